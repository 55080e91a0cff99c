"""The command line: set up a warehouse, run the nightly batch, or run any single job."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta
from typing import get_args

from pyspark.sql import SparkSession

from nightledger.jobs import JOBS
from nightledger.model import WAREHOUSE_TABLES, LoadRefused
from nightledger.plans.ingest.landing import land_inbox, land_source
from nightledger.plans.nightly.batch import NightlyBatch
from nightledger.plans.nightly.first_load import create_tables
from nightledger.plans.nightly.past_nights import record_report_changes, replay_nights
from nightledger.plans.nightly.status import (
    daily_account,
    history_links,
    run_account,
    table_changes,
    table_status,
)
from nightledger.plans.nightly.withdrawal import withdraw_night
from nightledger.session import start_session
from nightledger.sources.database import SETTINGS_PREFIX, DatabaseSource
from nightledger.sources.inbox import Inbox
from nightledger.sources.operational import ExportedSource, Source
from nightledger.sources.tables import open_tables, open_warehouse
from nightledger.storage.warehouse import Warehouse
from nightledger.storage.watermarks import WATERMARKS_TABLE
from nightledger.streaming.inbox_watch import polling_writer

log = logging.getLogger("nightledger")

EXIT_LOAD_REJECTED = 3
_DATABASE = "database"
_STATUS_VIEWS = {"tables": table_status, "days": daily_account, "links": history_links}
_PARSERS = {
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    timedelta: lambda minutes: timedelta(minutes=float(minutes)),
    tuple: lambda numbers: tuple(map(int, numbers.split(","))),
    int: int,
    float: float,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. The exit code is ``REFUSED`` if the input was not fit to be loaded."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command is _job:
        try:
            args.options = _parse_job_options(JOBS[args.name], args.warehouse, args.set)
        except ValueError as error:
            parser.error(str(error))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        args.command(SparkSession.getActiveSession() or start_session(), args)
    except LoadRefused as refusal:
        log.error("refused: %s", refusal)
        return EXIT_LOAD_REJECTED
    return 0


def _init(spark: SparkSession, args: argparse.Namespace) -> None:
    """Create an empty warehouse. Its first run loads the whole source."""
    with Warehouse(spark, args.warehouse).update() as draft:
        create_tables(draft)


def _adopt(spark: SparkSession, args: argparse.Namespace) -> None:
    """Create a warehouse over existing histories and facts, without copying them."""
    needed = [*WAREHOUSE_TABLES, WATERMARKS_TABLE]
    open_warehouse(spark, args.data, args.warehouse, needed, args.watermark)


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load late files and the oldest waiting day, rebuild the fraud report, publish and archive."""
    batch = _create_batch(spark, args)
    for run in batch.run_backlog():
        run_account(spark, [run]).show(truncate=False)
        if not (args.all_days or run.is_catch_up):
            break
    batch.refuse_outdated_lists()


def _withdraw(spark: SparkSession, args: argparse.Namespace) -> None:
    """Take one night's files back, and load the later nights again from the archive."""
    batch = _create_batch(spark, args)
    before = batch.warehouse.snapshot()
    withdraw_night(batch, args.night)
    table_changes(before, batch.warehouse.snapshot()).show(truncate=False)


def _changes(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store the lines that each night added to the fraud report or dropped from it."""
    changes = record_report_changes(Warehouse(spark, args.warehouse))
    counts = changes.groupBy("file_date", "change_kind").count()
    counts.orderBy("file_date", "change_kind", ascending=[False, True]).show()


def _replay(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compute every night's reports again from the warehouse alone, and sum them up."""
    summaries = replay_nights(Warehouse(spark, args.warehouse))
    summaries.orderBy("file_date", "job_name", ascending=[False, True]).show(
        truncate=False
    )


def _watch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep running, and load each day as soon as its files are complete."""
    with _create_batch(spark, args).keeping_inputs() as batch:
        polling_writer(batch).trigger(
            processingTime=args.every
        ).start().awaitTermination()


def _land(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the waiting files and the source as tables, for jobs that check them unloaded."""
    with Warehouse(spark, args.warehouse).update() as draft:
        land_inbox(draft, Inbox(spark, args.inbox))
        if args.source:
            land_source(draft, _open_source(spark, args.source))


def _status(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show what the warehouse holds: by table, by day of the fact, or by link of the histories."""
    _STATUS_VIEWS[args.by](Warehouse(spark, args.warehouse).snapshot()).show(
        truncate=False
    )


def _unused(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the folders that the latest publications do not need. Nothing is deleted."""
    for folder in Warehouse(spark, args.warehouse).unused_folders(args.keep):
        print(folder)


def _job(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run one job by name."""
    result = JOBS[args.name](spark, args.data, **args.options)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)


def _create_batch(spark: SparkSession, args: argparse.Namespace) -> NightlyBatch:
    inbox = Inbox(spark, args.inbox, args.archive)
    return NightlyBatch(
        _open_source(spark, args.source), inbox, Warehouse(spark, args.warehouse)
    )


def _open_source(spark: SparkSession, location: str) -> Source:
    if location == _DATABASE:
        return DatabaseSource.from_session(spark)
    return ExportedSource(open_tables(spark, location))


def _parse_job_options(
    job: Callable, warehouse: str | None, settings: Sequence[str]
) -> dict:
    """A job's keyword arguments. Each setting is read as the type of its parameter."""
    parameters = inspect.signature(job).parameters
    parsers = {
        name: _PARSERS[kind]
        for name, parameter in parameters.items()
        for kind in (*get_args(parameter.annotation), type(parameter.default))
        if kind in _PARSERS
    }
    options = {}
    if warehouse:
        if "warehouse_dir" not in parameters:
            raise ValueError(f"{job.__name__} stores no table; use --output")
        options["warehouse_dir"] = warehouse
    for setting in settings:
        name, _, text = setting.partition("=")
        if name not in parsers:
            raise ValueError(
                f"{job.__name__} has no setting {name}; it has {list(parsers)}"
            )
        options[name] = parsers[name](text)
    return options


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="nightledger", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")
    locations = {
        "source": f"folder of exported source tables, or '{_DATABASE}' for {SETTINGS_PREFIX}*",
        "inbox": "folder into which the day's files are dropped",
        "archive": "folder to which consumed files are moved",
        "warehouse": "folder of the warehouse",
        "data": "a warehouse, or a folder of <table>.parquet",
    }

    def add(command: Callable, *needed: str) -> argparse.ArgumentParser:
        name = command.__name__.lstrip("_")
        summary = command.__doc__
        added = commands.add_parser(
            name,
            help=summary,
            description=summary,
            formatter_class=argparse.RawTextHelpFormatter,
        )
        added.set_defaults(command=command)
        for location in needed:
            added.add_argument(f"--{location}", required=True, help=locations[location])
        return added

    add(_init, "warehouse")
    add(_adopt, "data", "warehouse").add_argument(
        "--watermark",
        required=True,
        type=datetime.fromisoformat,
        help="how far they are loaded",
    )
    add(_run, "source", "inbox", "warehouse", "archive").add_argument(
        "--all-days", action="store_true", help="go on until no day waits"
    )
    add(_watch, "source", "inbox", "warehouse", "archive").add_argument(
        "--every", default="1 minute", help="how often to look into the inbox"
    )
    add(_land, "inbox", "warehouse").add_argument("--source", help=locations["source"])
    add(_withdraw, "source", "inbox", "warehouse", "archive").add_argument(
        "--night",
        required=True,
        type=date.fromisoformat,
        help="the day of the wrong files",
    )
    add(_changes, "warehouse")
    add(_replay, "warehouse")
    add(_status, "warehouse").add_argument(
        "--by", choices=_STATUS_VIEWS, default="tables"
    )
    add(_unused, "warehouse").add_argument(
        "--keep", type=int, default=7, help="how many publications must stay readable"
    )

    job = add(_job, "data")
    job.add_argument("name", choices=JOBS, metavar="name", help="one of the jobs below")
    job.add_argument(
        "--warehouse", help="where the job stores its tables; else in scratch space"
    )
    job.add_argument(
        "--output", help="new folder for the result; else its first rows are shown"
    )
    job.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the job; times in ISO form, lengths of time in minutes",
    )
    summaries = (
        f"{name}\n    {run.__doc__.splitlines()[0]}" for name, run in JOBS.items()
    )
    job.epilog = "\n".join(summaries)
    return parser
