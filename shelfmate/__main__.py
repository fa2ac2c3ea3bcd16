"""Entry point for `python -m shelfmate` and for spark-submit."""

from shelfmate.cli import main

if __name__ == "__main__":
    main()
