"""Operational card, account and client tables, conformed to the warehouse's column names."""

from datetime import datetime
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightledger.functions.times import timestamp_ntz_lit
from nightledger.model import Entity
from nightledger.sources.tables import Tables


class Source(Protocol):
    """Interface for extracting data from the operational system."""

    def table(self, entity: Entity) -> DataFrame:
        """Return all rows with their original source columns."""

    def changes(self, entity: Entity, watermark: datetime) -> DataFrame:
        """Return the rows that changed strictly after the watermark, with their ``change_ts``."""

    def keys(self, entity: Entity) -> DataFrame:
        """Return all current keys. Comparing keys is the only way to detect hard deletes."""


def changed_after(watermark: Column) -> Column:
    """Build ``coalesce(update_dt, create_dt) > watermark`` in a form that can be pushed down."""
    updated = F.col("update_dt")
    created = F.col("create_dt")
    return (updated > watermark) | (updated.isNull() & (created > watermark))


def conform_columns(df: DataFrame) -> DataFrame:
    """Rename source columns to match the warehouse and add the last change time, ``change_ts``."""
    renamed = df.withColumnRenamed("account", "account_num")
    return renamed.withColumn("change_ts", F.coalesce("update_dt", "create_dt"))


class ExportedSource:
    """Reads operational data from exported tables named ``src_<entity>``."""

    def __init__(self, tables: Tables):
        self._tables = tables

    def table(self, entity: Entity) -> DataFrame:
        return self._tables[entity.source]

    def rows(self, entity: Entity) -> DataFrame:
        return conform_columns(self.table(entity))

    def changes(self, entity: Entity, watermark: datetime) -> DataFrame:
        return self.rows(entity).filter(changed_after(timestamp_ntz_lit(watermark)))

    def keys(self, entity: Entity) -> DataFrame:
        return self.rows(entity).select(entity.key)
