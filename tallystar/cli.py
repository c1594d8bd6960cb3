"""Command-line interface: ``list``, ``refresh``, ``run`` and ``stream``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallystar.jobs import JOBS
from tallystar.operators.summaries import SUMMARIES
from tallystar.plans.refresh import run_scheduled_refresh
from tallystar.plans.settings import SOURCE_KINDS, load_settings
from tallystar.session import build_session
from tallystar.sinks.tables import write_table
from tallystar.sources.extracts import read_sources
from tallystar.streaming.base import StreamJob, read_parquet_stream
from tallystar.streaming.monitors import (
    DiscountBursts,
    HourlyBookings,
    QuickCancellations,
)
from tallystar.streaming.warehouse import FactAppend, LandingIngest, SummaryStream

_STANDALONE_STREAMS = {
    "hourly_bookings": HourlyBookings,
    "discount_alerts": DiscountBursts,
    "quick_cancellations": QuickCancellations,
    "landing_ingest": LandingIngest,
}
_EXTRACT_DEPENDENT_STREAMS = ("fact_append", *SUMMARIES)


def _parse_assignments(assignments: Sequence[str]) -> dict[str, str]:
    return dict(assignment.partition("=")[::2] for assignment in assignments)


def _create_session(arguments: argparse.Namespace) -> SparkSession:
    return build_session(settings=_parse_assignments(arguments.conf))


def _list(_arguments: argparse.Namespace) -> int:
    for name, job in JOBS.items():
        print(f"{name:30}{inspect.getdoc(job).splitlines()[0]}")
    return 0


def _refresh(arguments: argparse.Namespace) -> int:
    overrides = {"source": arguments.source} if arguments.source else {}
    result = run_scheduled_refresh(
        _create_session(arguments), lambda: load_settings(arguments.config, **overrides)
    )
    return 0 if result else 1


def _parse_as_default_type(default: object, raw_value: str) -> object:
    """Parse ``raw_value`` as the type of the parameter's default value."""
    if isinstance(default, tuple):
        return tuple(
            _parse_as_default_type(default[0], item) for item in raw_value.split(",")
        )
    if isinstance(default, date):
        return type(default).fromisoformat(raw_value)
    if isinstance(default, bool):
        return {"true": True, "false": False}[raw_value.lower()]
    return raw_value


def _parse_job_arguments(
    job: Callable[..., DataFrame], assignments: Sequence[str]
) -> dict[str, object]:
    """Parse ``name=value`` strings into kwargs for the job's date, tuple and boolean parameters."""
    defaults = {
        name: parameter.default
        for name, parameter in inspect.signature(job).parameters.items()
        if isinstance(parameter.default, date | tuple | bool)
    }
    raw_values = _parse_assignments(assignments)
    if not raw_values.keys() <= defaults.keys():
        raise SystemExit(
            f"{job.__name__} lets you set: {', '.join(defaults) or 'nothing'}"
        )
    return {
        name: _parse_as_default_type(defaults[name], value)
        for name, value in raw_values.items()
    }


def _run(arguments: argparse.Namespace) -> int:
    job = JOBS[arguments.job]
    job_kwargs = _parse_job_arguments(job, arguments.set)
    spark = _create_session(arguments)
    if "output_dir" in inspect.signature(job).parameters:
        result = job(spark, arguments.data, output_dir=arguments.output, **job_kwargs)
    else:
        result = write_table(
            job(spark, arguments.data, **job_kwargs), arguments.output, job.__name__
        )
    result.show(arguments.show)
    return 0


def _build_stream_job(
    spark: SparkSession, name: str, data_dir: str, output_dir: str
) -> StreamJob:
    if name in _STANDALONE_STREAMS:
        return _STANDALONE_STREAMS[name](spark, output_dir)
    sources = read_sources(spark, data_dir)
    if name in SUMMARIES:
        return SummaryStream(spark, output_dir, SUMMARIES[name], **sources)
    return FactAppend(spark, output_dir, sources["customers"], sources["products"])


def _stream(arguments: argparse.Namespace) -> int:
    if arguments.job in _EXTRACT_DEPENDENT_STREAMS and not arguments.data:
        raise SystemExit(f"the stream {arguments.job} needs --data")
    spark = _create_session(arguments)
    job = _build_stream_job(spark, arguments.job, arguments.data, arguments.output)
    input_stream = read_parquet_stream(
        spark, arguments.arrivals, job.input_schema, arguments.files_per_batch
    )
    job.start(input_stream, arguments.every).awaitTermination()
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "tallystar", description="Sales warehouse jobs on Spark."
    )
    parser.add_argument(
        "--log-level", default="INFO", choices=["INFO", "WARNING", "ERROR"]
    )
    parser.add_argument("--log-file", help="append the log to this file as well")
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="overrides a Spark setting",
    )
    subparsers = parser.add_subparsers(required=True)

    subparsers.add_parser("list", help="name the batch jobs").set_defaults(
        command=_list
    )

    refresh = subparsers.add_parser(
        "refresh", help="rebuild and publish the whole star schema"
    )
    refresh.add_argument(
        "--config", required=True, help="settings as TOML, JSON or YAML"
    )
    refresh.add_argument(
        "--source", choices=SOURCE_KINDS, help="overrides the file's source"
    )
    refresh.set_defaults(command=_refresh)

    run = subparsers.add_parser("run", help="run one batch job and store its tables")
    run.add_argument("job", choices=JOBS, metavar="JOB", help="see the list command")
    run.add_argument("--data", required=True, help="folder of the input tables")
    run.add_argument("--output", required=True, help="folder for the job's tables")
    run.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="such as as_of=2026-07-01",
    )
    run.add_argument("--show", type=int, default=10, help="result rows to print")
    run.set_defaults(command=_run)

    stream = subparsers.add_parser("stream", help="run or resume one streaming job")
    stream.add_argument(
        "job", choices=[*_EXTRACT_DEPENDENT_STREAMS, *_STANDALONE_STREAMS]
    )
    stream.add_argument(
        "--arrivals", required=True, help="folder in which Parquet files appear"
    )
    stream.add_argument(
        "--output", required=True, help="this stream's tables and checkpoint"
    )
    stream.add_argument(
        "--data", help="folder of the extracts, for the fact and the summaries"
    )
    stream.add_argument(
        "--every", help='such as "1 minute"; by default, stop once caught up'
    )
    stream.add_argument(
        "--files-per-batch", type=int, help="by default, all that have arrived"
    )
    stream.set_defaults(command=_stream)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    arguments = _build_parser().parse_args(argv)
    handlers: list[logging.Handler] = [logging.StreamHandler()]
    if arguments.log_file:
        handlers.append(logging.FileHandler(arguments.log_file, encoding="utf-8"))
    log_format = "{asctime} {levelname} {name}: {message}"
    logging.basicConfig(format=log_format, style="{", handlers=handlers)
    logging.getLogger("tallystar").setLevel(arguments.log_level)
    return arguments.command(arguments)
