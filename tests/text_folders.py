"""Helpers for reading and writing folders of text files without Spark."""

from __future__ import annotations

from pathlib import Path


def write_text_folder(folder: Path, lines_by_filename: dict[str, list[str]]) -> str:
    folder.mkdir(parents=True, exist_ok=True)
    for filename, lines in lines_by_filename.items():
        (folder / filename).write_bytes("".join(f"{line}\n" for line in lines).encode())
    return str(folder)


def read_output_lines(folder: Path | str) -> list[str]:
    """Return the lines of a job's output part files, read in filename order."""
    part_files = sorted(Path(folder).glob("part-*"))
    return [
        line
        for part_file in part_files
        for line in part_file.read_bytes().decode().split("\n")[:-1]
    ]
