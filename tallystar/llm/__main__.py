"""Command-line entry point for the corpus jobs."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from tallystar.llm.jobs import JOBS
from tallystar.session import build_session
from tallystar.sinks.tables import write_table


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job and write its result to a table of the same name, alongside any other output files."""
    parser = argparse.ArgumentParser(
        "tallystar.llm", description="Corpus jobs on Spark."
    )
    parser.add_argument("job", choices=JOBS)
    parser.add_argument("--data", required=True, help="folder of the corpus tables")
    parser.add_argument(
        "--output", required=True, help="folder for the job's table and files"
    )
    args = parser.parse_args(argv)

    job = JOBS[args.job]
    writes_files = "output_dir" in inspect.signature(job).parameters
    options = {"output_dir": args.output} if writes_files else {}
    result = job(build_session(), args.data, **options)
    write_table(result, args.output, args.job).show(10)


if __name__ == "__main__":
    main()
