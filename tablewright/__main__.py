"""CLI entry point: ``python -m tablewright list`` and ``python -m tablewright run JOB --data DIR --out DIR``."""

from __future__ import annotations

import argparse
import ast
import inspect
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from tablewright.catalog import Job, discover_jobs
from tablewright.runtime import build_session
from tablewright.sources.outputs import JobOutput


def run_job(
    spark: SparkSession, job: Job, data_dir: str, out_dir: str, **settings: object
) -> DataFrame:
    """Run a job and write its output under ``<out_dir>/<job>``. Single-table jobs write a ``result`` table."""
    if "out_dir" in inspect.signature(job).parameters:
        return job(spark, data_dir, out_dir=out_dir, **settings)
    with JobOutput(spark, job.__name__, out_dir) as out:
        return out.store("result", job(spark, data_dir, **settings))


def _setting(text: str) -> tuple[str, object]:
    """Parse ``NAME=VALUE``, reading the value as a Python literal and falling back to a string."""
    name, value = text.split("=", 1)
    try:
        return name, ast.literal_eval(value)
    except (SyntaxError, ValueError):
        return name, value


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    """List the available jobs, or run the selected jobs and show the first rows of each result."""
    jobs = jobs or discover_jobs()
    parser = argparse.ArgumentParser(
        prog="tablewright", description="Analytics jobs for large tables on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs and what each does")
    run_parser = subparsers.add_parser("run", help="run one or more jobs")
    run_parser.add_argument("jobs", nargs="+", choices=jobs, metavar="JOB")
    run_parser.add_argument(
        "--data", required=True, help="folder with the input tables or CSV feeds"
    )
    run_parser.add_argument("--out", required=True, help="folder for the output tables")
    run_parser.add_argument(
        "--set",
        type=_setting,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a job's option",
    )
    run_parser.add_argument(
        "--master", help="Spark master; by default that of the environment"
    )
    run_parser.add_argument(
        "--show", type=int, default=20, help="number of result rows to print"
    )
    args = parser.parse_args(argv)

    if args.command == "list":
        for name, job in jobs.items():
            print(f"{name:30}{inspect.getdoc(job).splitlines()[0]}")
        return
    settings = dict(args.set)
    for name in args.jobs:
        if unknown := settings.keys() - inspect.signature(jobs[name]).parameters:
            parser.error(f"{name} has no option {', '.join(sorted(unknown))}")
    spark = build_session(args.master)
    for name in args.jobs:
        run_job(spark, jobs[name], args.data, args.out, **settings).show(args.show)


if __name__ == "__main__":
    main()
