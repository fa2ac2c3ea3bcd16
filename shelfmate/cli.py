"""Command-line interface: one subcommand per job, with arguments derived from its signature."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import datetime, timezone
from typing import Any, get_type_hints

from pyspark.sql import DataFrame

from shelfmate.plans import (
    core,
    file_jobs,
    graph,
    learning,
    maintenance,
    reports,
    serving,
    similarity,
    staged_run,
    streams,
    variants,
)
from shelfmate.session import build_session
from shelfmate.sources import scratch
from shelfmate.sources.tables import write_table

Job = Callable[..., Any]

FILE_JOBS: dict[str, Job] = {
    "recommend": staged_run.recommend_files,
    "baskets": file_jobs.collect_baskets,
    "counts": file_jobs.count_pairs,
    "weights": file_jobs.normalize_counts,
    "contributions": file_jobs.multiply_model,
    "scores": file_jobs.sum_scores,
    "train": file_jobs.train_model,
    "apply": file_jobs.score_ratings,
    "import": file_jobs.import_ratings,
    "validate": file_jobs.validate_ratings,
    "audit": file_jobs.audit_model,
}

# Every public function defined in these modules is registered as a job.
JOB_MODULES = (
    core,
    serving,
    variants,
    similarity,
    reports,
    maintenance,
    graph,
    learning,
    streams,
)


def get_commands() -> dict[str, Job]:
    """Return all jobs, keyed by command name."""
    return FILE_JOBS | {
        name.replace("_", "-"): job
        for module in JOB_MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


def build_parser() -> argparse.ArgumentParser:
    """Build a parser whose namespace holds the selected `job` and its arguments."""
    parser = argparse.ArgumentParser(
        prog="shelfmate", description="Item-to-item recommendations."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, job in get_commands().items():
        job_doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=job_doc.splitlines()[0], description=job_doc
        )
        subparser.set_defaults(job=job)
        _add_parameters(subparser, job)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job. Write any result DataFrame to `--result` if set, or show its first rows."""
    arguments = vars(build_parser().parse_args(argv))
    job = arguments.pop("job")
    result_path = arguments.pop("result", None)
    spark = build_session()
    with scratch.scope(spark):
        result = job(spark, **arguments)
        if result_path:
            write_table(result, result_path)
        elif isinstance(result, DataFrame):
            result.show(truncate=60)


def _add_parameters(parser: argparse.ArgumentParser, job: Job) -> None:
    hints = get_type_hints(job)
    converters = {int: int, float: float, datetime: _instant}
    for name, parameter in list(inspect.signature(job).parameters.items())[1:]:
        flag = f"--{name.replace('_', '-')}"
        converter = converters.get(hints[name], str)
        if parameter.default is parameter.empty:
            parser.add_argument(name, type=converter)
        elif hints[name] is bool:
            parser.add_argument(flag, action="store_true")
        else:
            help_text = None if parameter.default is None else "default: %(default)s"
            parser.add_argument(
                flag, type=converter, default=parameter.default, help=help_text
            )
    if hints["return"] is DataFrame:
        parser.add_argument(
            "--result", help="write the result as a Parquet table at this path"
        )


def _instant(text: str) -> datetime:
    """Parse an ISO 8601 date or timestamp, assuming UTC if it has no offset."""
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)
