"""Command-line interface to list the built-in jobs, run a job, or show a published table."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from holdfast.plans import (
    evaluation,
    explanation,
    features,
    population,
    preparation,
    reports,
    scoring,
    streams,
    training,
)
from holdfast.session import build_session
from holdfast.sources.database import Database
from holdfast.sources.published import publish, read_published

RESULT_TABLE = "result"

_PLAN_MODULES = (
    reports,
    preparation,
    features,
    population,
    training,
    evaluation,
    scoring,
    explanation,
    streams,
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public plan functions whose first two parameters are `spark` and `data_dir`, keyed by name."""
    return {
        name: function
        for module in _PLAN_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, job in discover_jobs().items():
            print(f"{name:36} {inspect.getdoc(job).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("holdfast").setLevel(logging.INFO)
    spark = build_session(args.master, dict(args.conf))
    df = (
        _run_job(spark, args)
        if args.command == "run"
        else read_published(spark, args.output, args.table)
    )
    df.show(args.rows, truncate=False)


def _run_job(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    job = discover_jobs()[args.job]
    job_params = inspect.signature(job).parameters
    job_kwargs = {"output_dir": args.output} if "output_dir" in job_params else {}
    if args.model:
        if "model_dir" not in job_params:
            raise SystemExit(f"{args.job} takes no --model")
        job_kwargs["model_dir"] = args.model
    result_df = job(
        spark, args.data or _get_database_from_env().extract(spark), **job_kwargs
    )
    if not args.output:
        return result_df
    publish({RESULT_TABLE: result_df}, args.output)
    return read_published(spark, args.output, RESULT_TABLE)


def _get_database_from_env() -> Database:
    if database := Database.from_environment():
        return database
    raise SystemExit("Give --data, or name a database in DB_URL or DB_HOST")


def _setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _build_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--master", help="the Spark master; by default that of spark-submit, or local"
    )
    common_parser.add_argument(
        "--conf", action="append", default=[], type=_setting, metavar="KEY=VALUE"
    )
    common_parser.add_argument(
        "--rows", type=int, default=20, help="how many rows to print"
    )

    parser = argparse.ArgumentParser(
        prog="holdfast", description="Merchant retention analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs")

    run_parser = subparsers.add_parser(
        "run", parents=[common_parser], help="run a job and print its first rows"
    )
    run_parser.add_argument("job", choices=discover_jobs(), metavar="JOB")
    run_parser.add_argument(
        "--data",
        help="the folder of input tables; by default the database in the environment",
    )
    run_parser.add_argument(
        "--output",
        help=f"the folder to publish the job's tables and its `{RESULT_TABLE}` in",
    )
    run_parser.add_argument(
        "--model", help="the output folder of an earlier run whose model is to be used"
    )

    show_parser = subparsers.add_parser(
        "show",
        parents=[common_parser],
        help="print the first rows of a published table",
    )
    show_parser.add_argument("output", help="the folder that a job has published to")
    show_parser.add_argument("table")
    return parser
