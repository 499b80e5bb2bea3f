"""Run the card-fraud mart's jobs on a warehouse."""

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from pathlib import Path

from cardsentry.fraud import report
from cardsentry.fraud.export import export_report
from cardsentry.fraud.owners import Versions
from cardsentry.fraud.reconciliation import find_days_to_backfill
from cardsentry.history import repair
from cardsentry.history.dimensions import DIMENSIONS
from cardsentry.plans.nightly import NightlyJob
from cardsentry.plans.recovery import compute_control_totals
from cardsentry.plans.upkeep import compact_warehouse, find_superseded_folders
from cardsentry.session import build_session
from cardsentry.sources.tables import CatalogSchema, Database, TableFolder
from cardsentry.sources.warehouse import Warehouse

_DIMENSIONS_BY_NAME = {dimension.name: dimension for dimension in DIMENSIONS}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command that `argv` names."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("cardsentry").setLevel(logging.INFO)
    spark = build_session()
    initial = TableFolder(spark, args.initial) if args.initial else None
    args.command(Warehouse(spark, args.warehouse, initial), args)


def nightly(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Load the waiting files and the bank's tables, publish the report and archive the files."""
    _build_job(warehouse, args).run(args.landing, args.archive, args.run_time)


def catch_up(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Make one nightly run for each day whose files are waiting, oldest first."""
    _build_job(warehouse, args).catch_up(args.landing, args.archive)


def bootstrap(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Create the missing tables, build the histories and publish a first report."""
    _build_job(warehouse, args).bootstrap(args.run_time)


def backfill(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Rebuild a range of days in the report after late data came."""
    run_date = args.run_time.date()
    versions = Versions(args.versions)
    report.backfill(warehouse, args.first_day, args.last_day, run_date, versions)


def reconcile(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Print the days on which the report differs from what the present tables give."""
    for day in find_days_to_backfill(warehouse, Versions(args.versions)):
        print(day)


def export(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Bring a plain Parquet copy of the report up to date, and print the days that gained rows."""
    for day in export_report(warehouse, args.folder):
        print(day)


def compact(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Merge each table's writes, and print the folders that can then be removed."""
    compact_warehouse(warehouse)
    for folder in find_superseded_folders(warehouse):
        print(folder)


def roll_back(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Put a history and its mark back to an earlier moment."""
    repair.roll_back(warehouse, _DIMENSIONS_BY_NAME[args.dimension], args.time)


def totals(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Print each table's rows, open versions and mark."""
    compute_control_totals(warehouse).orderBy("table_name").show(truncate=False)


def _build_job(warehouse: Warehouse, args: argparse.Namespace) -> NightlyJob:
    if args.bank_folder:
        bank = TableFolder(warehouse.spark, args.bank_folder)
    elif args.bank_schema:
        bank = CatalogSchema(warehouse.spark, args.bank_schema)
    else:
        bank = Database(warehouse.spark, **json.loads(args.bank_jdbc.read_text()))
    return NightlyJob(warehouse, bank, versions=Versions(args.versions))


def _build_parser() -> argparse.ArgumentParser:
    stored, bank, files, timed, rules = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    stored.add_argument(
        "--warehouse", required=True, help="folder of the mart's tables"
    )
    stored.add_argument(
        "--initial", help="folder of Parquet tables that the warehouse builds on"
    )
    source = bank.add_mutually_exclusive_group(required=True)
    source.add_argument(
        "--bank-folder", help="folder with the bank's tables as Parquet"
    )
    source.add_argument(
        "--bank-schema", help="schema in Spark's catalog with the bank's tables"
    )
    source.add_argument(
        "--bank-jdbc", type=Path, help="JSON file of options and table_options"
    )
    files.add_argument(
        "--landing", required=True, help="folder in which the daily files arrive"
    )
    files.add_argument(
        "--archive", required=True, help="folder to which consumed files move"
    )
    now = datetime.now().replace(microsecond=0)
    timed.add_argument(
        "--run-time", type=datetime.fromisoformat, default=now, help="default: now"
    )
    rules.add_argument(
        "--versions",
        choices=[versions.value for versions in Versions],
        default=Versions.ANY.value,
        help="which history rows the rules see (default: %(default)s)",
    )

    parser = argparse.ArgumentParser(prog="cardsentry", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        command: Callable, *options: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = command.__name__.replace("_", "-")
        own = commands.add_parser(
            name, parents=[stored, *options], help=command.__doc__
        )
        own.set_defaults(command=command)
        return own

    add(nightly, bank, files, timed, rules)
    add(catch_up, bank, files, rules)
    add(bootstrap, bank, timed, rules)
    add(totals)
    add(reconcile, rules)
    add(export).add_argument("folder", help="folder of the plain copy")
    add(compact)
    days = add(backfill, timed, rules)
    days.add_argument("first_day", type=date.fromisoformat)
    days.add_argument("last_day", type=date.fromisoformat)
    target = add(roll_back)
    target.add_argument("dimension", choices=_DIMENSIONS_BY_NAME)
    target.add_argument("time", type=datetime.fromisoformat)
    return parser
