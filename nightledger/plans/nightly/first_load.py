"""Warehouse creation and initial load."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightledger.functions.times import start_of_day
from nightledger.model import SCHEMAS, WAREHOUSE_TABLES, LoadRefused
from nightledger.operators.rows import scalar
from nightledger.plans.nightly.day import load_day
from nightledger.plans.nightly.status import table_status
from nightledger.sources.inbox import FILE_PATTERNS
from nightledger.sources.operational import ExportedSource
from nightledger.sources.tables import open_tables
from nightledger.sources.transaction_files import classify_lines
from nightledger.storage.calendar import record_night, record_run
from nightledger.storage.warehouse import Draft, Warehouse
from nightledger.storage.watermarks import seed_watermarks

# The watermark of a source that has never been loaded.
INITIAL_WATERMARK = datetime(1900, 1, 1)


def create_tables(draft: Draft) -> None:
    """Create empty history and fact tables, and seed the watermarks for an initial full load."""
    if any(name in draft for name in WAREHOUSE_TABLES):
        raise LoadRefused("the warehouse exists already")
    for name in WAREHOUSE_TABLES:
        draft.attach(name, SCHEMAS[name])
    seed_watermarks(draft, INITIAL_WATERMARK)


def warehouse_initial_load(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build a warehouse from the full source and the first day's files; return its table status."""
    tables = open_tables(spark, data_dir)
    day = scalar(tables["transaction_lines"], F.min("file_date"))
    if day is None:
        raise LoadRefused("there is no transaction file to start from")
    files = {
        kind: tables[kind].filter(F.col("file_date") == day) for kind in FILE_PATTERNS
    }
    warehouse = Warehouse(spark, warehouse_dir)
    with warehouse.update() as draft:
        create_tables(draft)
        start_bookmark = draft.bookmark()
        lines = classify_lines(files["transaction_lines"])
        load_day(
            draft, ExportedSource(tables), lambda: (lines, start_of_day(day)), files.get
        )
        record_night(draft, day, start_of_day(day))
        record_run(draft, start_bookmark)
    return table_status(warehouse.snapshot()).drop("live_rows")
