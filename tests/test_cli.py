"""Command-line interface tests."""

from datetime import datetime, timezone

import pytest

from shelfmate.cli import build_parser, get_commands, main
from tests.awkward_shop import BASE_TIME, write_rows


@pytest.mark.parametrize("name", get_commands())
def test_every_command_prints_help(name, capsys):
    with pytest.raises(SystemExit) as exc_info:
        build_parser().parse_args([name, "--help"])
    assert exc_info.value.code == 0 and f"shelfmate {name}" in capsys.readouterr().out


def test_options_are_parsed_to_job_parameter_types():
    argv = ["neighbourhood-size-sweep", "shop", "--k", "3", "--cutoff", "2024-05-01"]
    args = build_parser().parse_args(argv)
    assert (args.k, args.cutoff) == (3, datetime(2024, 5, 1, tzinfo=timezone.utc))


def test_batch_job_writes_result(spark, small_shop, tmp_path):
    main(["also-rated-items", small_shop, "--k", "2", "--result", str(tmp_path)])
    assert {row.rank for row in spark.read.parquet(str(tmp_path)).collect()} == {1, 2}


def test_streaming_job_processes_backlog_and_prints_result(spark, tmp_path, capsys):
    write_rows(
        tmp_path / "inbox" / "0.parquet", "ratings", [(1, 5, 77, 3.0, None, BASE_TIME)]
    )
    main(
        ["follow-baskets", str(tmp_path / "inbox"), str(tmp_path / "baskets"), "--once"]
    )
    assert "[77]" in capsys.readouterr().out
