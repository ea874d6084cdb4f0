"""Run any job in `voltframe.plans`, or inspect a stored table, from the command line."""

from __future__ import annotations

import argparse
import inspect
import logging
import pkgutil
import sys
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from importlib import import_module

from pyspark.sql import DataFrame

from voltframe import plans
from voltframe.config import (
    DEFAULT_CONFIG,
    MODEL_SCOPES,
    QUICK_TREES,
    RunConfig,
    TreeSettings,
)
from voltframe.features.calendar import build_statutory_holidays
from voltframe.session import build_session
from voltframe.sinks.tables import Table
from voltframe.sources.tables import InputError

_TREE_PRESETS = {"quick": QUICK_TREES, "full": TreeSettings()}


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in `voltframe.plans` whose first parameters are `spark` and `data_dir`, by name."""
    modules = [
        import_module(f"{plans.__name__}.{module.name}")
        for module in pkgutil.iter_modules(plans.__path__)
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
        if list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit status."""
    jobs = discover_jobs()
    args = _build_parser(jobs).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    spark = build_session(args.master)
    try:
        if args.command == "show":
            result = Table(spark, args.table).read()
        elif args.command == "holidays":
            result = build_statutory_holidays(spark, *args.years, args.eves)
        else:
            result = jobs[args.command](spark, args.data, **_build_job_arguments(args))
    except (InputError, FileNotFoundError) as error:
        print(error, file=sys.stderr)
        return 1
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(args.rows, truncate=False)
    return 0


def _build_parser(jobs: dict[str, Callable[..., DataFrame]]) -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument("--master", help="Spark master; leave out under spark-submit")
    common.add_argument(
        "--rows", type=int, default=20, help="how many rows of the result to print"
    )
    common.add_argument(
        "--save",
        metavar="PATH",
        help="write the whole result to a new Parquet folder instead",
    )
    parser = argparse.ArgumentParser(prog="voltframe", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)
    show_parser = subparsers.add_parser(
        "show", parents=[common], help="Read a table or report that a job stored."
    )
    show_parser.add_argument("table", help="its folder, such as OUTPUT/forecasts")
    holidays_parser = subparsers.add_parser(
        "holidays", parents=[common], help="Compute a holidays table from Swedish law."
    )
    holidays_parser.add_argument(
        "years", type=int, nargs=2, metavar="YEAR", help="the first and the last year"
    )
    holidays_parser.add_argument(
        "--eves",
        action="store_true",
        help="add Midsummer, Christmas and New Year's Eve",
    )
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        _add_job_options(
            subparsers.add_parser(
                name, parents=[common], help=summary, description=description
            ),
            job,
        )
    return parser


def _add_job_options(
    parser: argparse.ArgumentParser, job: Callable[..., DataFrame]
) -> None:
    job_params = inspect.signature(job).parameters
    parser.add_argument("--data", required=True, help="folder of the input tables")
    if "output_dir" in job_params:
        parser.add_argument(
            "--output",
            dest="output_dir",
            required=True,
            help="folder for stored tables and reports",
        )
    if "landing_dir" in job_params:
        parser.add_argument(
            "--landing",
            dest="landing_dir",
            help="folder of landed files, instead of the input table",
        )
    if "first_run_date" in job_params:
        parser.add_argument(
            "--first-run-date",
            type=date.fromisoformat,
            help="default: 20 days before --run-date",
        )
    if "config" in job_params:
        today = datetime.now(UTC).date()
        parser.add_argument(
            "--run-date",
            type=date.fromisoformat,
            default=today,
            help="default: today in UTC",
        )
        parser.add_argument(
            "--time-zone",
            default=DEFAULT_CONFIG.time_zone,
            help="whose midnight ends a market day",
        )
        parser.add_argument(
            "--models",
            choices=MODEL_SCOPES,
            default=DEFAULT_CONFIG.model_scope,
            help="who shares models",
        )
        parser.add_argument(
            "--trees",
            choices=_TREE_PRESETS,
            help="size of the models; default: quick for many fits",
        )
        parser.add_argument(
            "--as-known",
            action="store_true",
            help="daily job: ignore fetches after the run date",
        )
        parser.add_argument(
            "--batch-bytes",
            type=int,
            help="streams: size of a batch; default: 128 MB per core",
        )


def _build_job_arguments(args: argparse.Namespace) -> dict:
    param_names = ("output_dir", "landing_dir", "first_run_date")
    job_kwargs = {name: getattr(args, name) for name in param_names if name in args}
    if "run_date" in args:
        job_kwargs["config"] = RunConfig(
            args.run_date,
            args.time_zone,
            model_scope=args.models,
            trees=_TREE_PRESETS.get(args.trees),
            use_later_fetches=not args.as_known,
            batch_bytes=args.batch_bytes,
        )
    return job_kwargs
