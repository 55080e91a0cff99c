"""Resolve a job's input tables and target warehouse."""

from collections.abc import Callable, Sequence
from datetime import date, datetime
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from nightledger.model import SCHEMAS
from nightledger.storage.calendar import (
    WATERMARK_ENV_VAR,
    get_env_timestamp,
    get_recorded_night,
)
from nightledger.storage.files import FileSystem, literal_path
from nightledger.storage.warehouse import Snapshot, Warehouse
from nightledger.storage.watermarks import (
    WATERMARKS_TABLE,
    read_watermarks,
    seed_watermarks,
)


class Tables(Protocol):
    """Table lookup by name, backed by a folder, a warehouse snapshot or a dict of DataFrames."""

    def __getitem__(self, name: str, /) -> DataFrame: ...


class TableFolder:
    """A folder that holds each table as ``<name>.parquet``, read with its fixed schema."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = FileSystem(spark, folder).absolute(folder)

    def __getitem__(self, name: str) -> DataFrame:
        paths = map(literal_path, self.folders(name))
        return self._spark.read.schema(SCHEMAS[name]).parquet(*paths)

    def days(self, name: str, date_filter: Callable[[date], bool]) -> DataFrame:
        """Return the full table. It is not partitioned by day, so no files can be pruned."""
        return self[name]

    def folders(self, name: str) -> list[str]:
        return [f"{self._folder}/{name}.parquet"]


def open_tables(
    spark: SparkSession, data_dir: str, night: date | None = None
) -> Snapshot | TableFolder:
    """Return the warehouse snapshot published for ``night``, or the latest one by default.

    Without ``night``, fall back to plain Parquet tables if ``data_dir`` holds no warehouse.
    """
    warehouse = Warehouse(spark, data_dir)
    snapshot = warehouse.snapshot()
    if night:
        return warehouse.bookmarked(get_recorded_night(snapshot, night).after)
    return snapshot if snapshot.version else TableFolder(spark, data_dir)


def get_watermark(tables: Tables, source: str) -> datetime:
    """Return the source's stored watermark, falling back to the environment setting."""
    if isinstance(tables, Snapshot) and WATERMARKS_TABLE in tables:
        return read_watermarks(tables)[source]
    return get_env_timestamp(WATERMARK_ENV_VAR)


def open_warehouse(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None,
    required_tables: Sequence[str],
    watermark: datetime | None = None,
) -> Warehouse:
    """Open the warehouse at ``warehouse_dir`` and attach any missing ``required_tables``.

    Missing tables are attached in place from ``data_dir``; their files are never copied or
    modified. If ``data_dir`` has no watermarks, they are initialized to ``watermark``.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    snapshot = warehouse.snapshot()
    missing = [name for name in required_tables if name not in snapshot]
    if missing:
        input_tables = open_tables(spark, data_dir)
        with warehouse.update() as draft:
            for name in missing:
                if name != WATERMARKS_TABLE:
                    draft.attach(name, SCHEMAS[name], input_tables.folders(name))
                elif isinstance(input_tables, Snapshot) and name in input_tables:
                    draft.attach(
                        name, input_tables[name].schema, input_tables.folders(name)
                    )
                else:
                    seed_watermarks(
                        draft, watermark or get_env_timestamp(WATERMARK_ENV_VAR)
                    )
    return warehouse
