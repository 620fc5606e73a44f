"""CLI entry point: ``python -m martwright <command> ...``. Exits with an error if a step fails."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Iterator, Sequence
from datetime import date
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

import martwright
from martwright.model import DIMENSIONS
from martwright.operators.calendar import Calendar
from martwright.plans.batches import Batches
from martwright.plans.dimensions import load_dimensions
from martwright.plans.extract import extract_folder
from martwright.plans.facts import load_facts
from martwright.plans.install import create_warehouse, register_views
from martwright.plans.nightly import load_drops
from martwright.session import get_session
from martwright.sources.warehouse import Warehouse

_FACTS = "facts"
_LOADS = (*(dimension.name for dimension in DIMENSIONS), _FACTS)
_JOB_OPTION_NAMES = ("target", "label", "load_date", "cutoff", "day", "first", "last")
_JOB_PACKAGES = ("inference", "maintenance", "plans", "quality", "reports", "streaming")
_MAX_DISPLAY_ROWS = 50


def find_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return jobs by name: public functions whose first parameters are ``(spark, source)``."""
    jobs = {}
    for module in _iter_job_modules():
        for name, function in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(function):
                continue
            if list(inspect.signature(function).parameters)[:2] == ["spark", "source"]:
                jobs[name] = function
    return jobs


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("martwright").setLevel(logging.INFO)
    if options.command == "jobs":
        for name, job in find_jobs().items():
            print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")
    else:
        options.run(get_session(), options)


def _iter_job_modules() -> Iterator[ModuleType]:
    for name in _JOB_PACKAGES:
        package = importlib.import_module(f"martwright.{name}")
        for module in pkgutil.iter_modules(package.__path__, f"martwright.{name}."):
            yield importlib.import_module(module.name)


def _create(spark: SparkSession, options: argparse.Namespace) -> None:
    """Create any missing tables and the calendar dimension."""
    calendar = Calendar(*options.calendar) if options.calendar else None
    create_warehouse(spark, options.warehouse, calendar, options.reset)


def _extract(spark: SparkSession, options: argparse.Namespace) -> None:
    """Overwrite the landing table with the CSV files in a folder."""
    warehouse = Warehouse(spark, options.warehouse)
    extract_folder(warehouse, options.folder, options.load_date)


def _load(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load dimensions and facts from the landing table, or resume an interrupted load."""
    warehouse = Warehouse(spark, options.warehouse)
    batch = Batches.landed(warehouse, options.load_date, options.label)
    dimensions = [
        dimension for dimension in DIMENSIONS if dimension.name in options.only
    ]
    load_dimensions(warehouse, batch, dimensions, options.null_safe)
    if _FACTS in options.only:
        load_facts(warehouse, batch, options.strict, options.guarded)


def _load_drops(spark: SparkSession, options: argparse.Namespace) -> None:
    """Extract and load the drop_date=<date> partitions in a folder, oldest first."""
    warehouse = Warehouse(spark, options.warehouse)
    load_drops(warehouse, options.folder, options.nights_per_pass)


def _log(spark: SparkSession, options: argparse.Namespace) -> None:
    """Show the latest row counts from the run log."""
    log_df = Warehouse(spark, options.warehouse).run_log()
    log_df.orderBy("entry", ascending=False).show(_MAX_DISPLAY_ROWS, truncate=False)


def _sql(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a Spark SQL query against the warehouse tables and show the result."""
    register_views(Warehouse(spark, options.warehouse))
    spark.sql(options.query).show(_MAX_DISPLAY_ROWS, truncate=False)


def _run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a job by name."""
    job = find_jobs()[options.job]
    job_kwargs = {
        name: value for name in _JOB_OPTION_NAMES if (value := getattr(options, name))
    }
    try:
        inspect.signature(job).bind(spark, options.warehouse, **job_kwargs)
    except TypeError as error:
        raise SystemExit(f"{options.job} {error}") from None
    result_df = job(spark, options.warehouse, **job_kwargs)
    if options.output:
        result_df.write.parquet(options.output, mode="errorifexists")
    else:
        result_df.show(_MAX_DISPLAY_ROWS)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="martwright", description=martwright.__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("jobs", help="List the jobs that 'run' knows.")

    def add_command(name: str, handler: Callable) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.add_argument("warehouse", help="the folder of the warehouse")
        subparser.set_defaults(run=handler)
        return subparser

    create = add_command("create", _create)
    create.add_argument(
        "--calendar", nargs=2, type=date.fromisoformat, metavar=("FIRST", "LAST")
    )
    create.add_argument(
        "--reset", action="store_true", help="empty the dimensions and facts"
    )

    extract = add_command("extract", _extract)
    drops = add_command("load-drops", _load_drops)
    drops.add_argument("--nights-per-pass", type=int, default=1)
    for folder_parser in (extract, drops):
        folder_parser.add_argument("folder")

    load = add_command("load", _load)
    load.add_argument("--only", nargs="+", choices=_LOADS, default=_LOADS)
    load.add_argument(
        "--label", default="", help="a new label loads the same export again"
    )
    load.add_argument(
        "--null-safe", action="store_true", help="compare null as a value"
    )
    load.add_argument(
        "--strict", action="store_true", help="fail on an unreadable value"
    )
    load.add_argument("--guarded", action="store_true", help="never repeat a row_id")
    for command_parser in (extract, load):
        command_parser.add_argument(
            "--load-date", type=date.fromisoformat, default=date.today()
        )

    add_command("log", _log)
    add_command("sql", _sql).add_argument("query")

    run = add_command("run", _run)
    run.add_argument("job", choices=sorted(find_jobs()), metavar="job")
    run.add_argument(
        "--target", help="where the job writes; by default a new work folder"
    )
    run.add_argument("--label", help="a new label loads the same export again")
    run.add_argument(
        "--output", help="write the result here as Parquet instead of showing it"
    )
    for option in ("--load-date", "--cutoff", "--day", "--first", "--last"):
        run.add_argument(option, type=date.fromisoformat)
    return parser
