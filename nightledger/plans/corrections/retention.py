"""Archive old data to cold tables to keep the nightly workload bounded."""

from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightledger.functions.times import day_of, start_of_day, timestamp_ntz_lit
from nightledger.functions.values import null_as_false
from nightledger.model import ENTITIES, Entity, get_table_columns
from nightledger.operators.lookups import lookup
from nightledger.operators.rows import union_all
from nightledger.operators.versions import is_open
from nightledger.plans.ingest.transactions import FACT_TABLE
from nightledger.session import run_concurrently
from nightledger.sources.tables import open_warehouse
from nightledger.storage.calendar import RETENTION_CUTOFF_ENV_VAR, get_env_timestamp
from nightledger.storage.warehouse import Draft

COLD_TABLE_TEMPLATE = "{}_cold"


def warehouse_retention(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    cutoff: datetime | None = None,
) -> DataFrame:
    """Archive old transactions and superseded versions, and return hot and cold table statistics.

    Each key retains its current version and every version valid at or after ``cutoff``. Hot and
    cold tables are published atomically, so an interrupted run cannot lose or duplicate rows.
    """
    cutoff = cutoff or get_env_timestamp(RETENTION_CUTOFF_ENV_VAR)
    time_columns = {entity.history: "effective_from" for entity in ENTITIES} | {
        FACT_TABLE: "trans_date"
    }
    with open_warehouse(
        spark, data_dir, warehouse_dir, list(time_columns)
    ).update() as draft:
        steps = {
            entity: partial(_archive_expired_versions, draft, entity, cutoff)
            for entity in ENTITIES
        }
        run_concurrently(
            spark,
            steps | {FACT_TABLE: partial(_archive_expired_transactions, draft, cutoff)},
        )
    return union_all(
        draft[tier_table].agg(
            F.lit(table_name).alias("table_name"),
            F.lit(tier).alias("store_name"),
            F.count("*").alias("row_count"),
            F.count_distinct(get_table_columns(table_name)[0]).alias("key_count"),
            F.min(time_column).alias("min_time"),
            F.max(time_column).alias("max_time"),
        )
        for table_name, time_column in time_columns.items()
        for tier, tier_table in (
            ("hot", table_name),
            ("cold", COLD_TABLE_TEMPLATE.format(table_name)),
        )
    )


def _archive_expired_versions(draft: Draft, entity: Entity, cutoff: datetime) -> None:
    history = draft[entity.history]
    effective_from = F.col("effective_from")
    retention_starts = (
        history.filter(effective_from <= timestamp_ntz_lit(cutoff))
        .groupBy(entity.key)
        .agg(F.max(effective_from))
    )
    versions = lookup(
        history, retention_starts.toDF(entity.key, "needed_from"), entity.key
    )
    should_archive = ~is_open() & null_as_false(effective_from < F.col("needed_from"))
    draft.append(
        COLD_TABLE_TEMPLATE.format(entity.history),
        versions.filter(should_archive).select(*entity.columns),
    )
    draft.replace(
        entity.history, versions.filter(~should_archive).select(*entity.columns)
    )


def _archive_expired_transactions(draft: Draft, cutoff: datetime) -> None:
    """Archive transactions before ``cutoff`` without reading or writing later date partitions."""

    def starts_before_cutoff(day: date) -> bool:
        return start_of_day(day) < cutoff

    transactions = draft.days(FACT_TABLE, starts_before_cutoff)
    should_archive = F.col("trans_date") < timestamp_ntz_lit(cutoff)
    draft.detach_days(FACT_TABLE, starts_before_cutoff)
    draft.append(
        COLD_TABLE_TEMPLATE.format(FACT_TABLE),
        transactions.filter(should_archive),
        day_of("trans_date"),
    )
    draft.append(FACT_TABLE, transactions.filter(~should_archive), day_of("trans_date"))
