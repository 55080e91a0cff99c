"""Incremental extraction from the operational system, based on the stored watermarks."""

from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightledger.functions.times import timestamp_ntz_lit
from nightledger.functions.values import entity_columns
from nightledger.model import CLIENTS, SOURCE_ENTITIES, Entity, LoadRefused
from nightledger.operators.rows import union_all
from nightledger.plans.ingest.blacklist import entries_after, latest_list
from nightledger.session import run_concurrently
from nightledger.sources.operational import ExportedSource, Source
from nightledger.sources.tables import open_tables, open_warehouse
from nightledger.sources.transaction_files import filter_well_formed
from nightledger.storage.warehouse import Draft, Warehouse
from nightledger.storage.watermarks import (
    WATERMARKS_TABLE,
    update_watermarks,
    read_watermarks,
)


@dataclass(frozen=True)
class Extract:
    """One entity's staged changes and the snapshot of its keys."""

    changes: DataFrame
    keys: DataFrame


def stage_changes(
    draft: Draft, source: Source, entity: Entity, watermark: datetime
) -> DataFrame:
    """Overwrite the entity's staging table, so that the source is read only once per run."""
    return draft.replace(f"stg_{entity.name}", source.changes(entity, watermark))


def stage_extract(
    draft: Draft, source: Source, entity: Entity, watermark: datetime
) -> Extract:
    """Overwrite the entity's staging table and then its key snapshot."""
    changes = stage_changes(draft, source, entity, watermark)
    return Extract(
        changes, draft.replace(f"stg_{entity.name}_keys", source.keys(entity))
    )


def validate_unique_keys(entity: Entity, *staged_dfs: DataFrame) -> None:
    """Reject the load if any staged table has a duplicate key, as the correct row is ambiguous."""
    keys = union_all(
        df.select(entity.key, F.lit(i).alias("table"))
        for i, df in enumerate(staged_dfs)
    )
    if not keys.groupBy("table", entity.key).count().filter("count > 1").isEmpty():
        raise LoadRefused(
            f"the source of {entity.name} delivered the same {entity.key} twice"
        )


def extract_clients(source: Source, warehouse: Warehouse) -> DataFrame:
    """Stage the clients that changed since the warehouse's watermark, and return them."""
    with warehouse.update() as draft:
        return stage_changes(
            draft, source, CLIENTS, read_watermarks(draft)[CLIENTS.name]
        )


def source_increment_extract(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stage the changed rows and all keys of the three source tables; list the staged changes."""
    source = ExportedSource(open_tables(spark, data_dir))
    with open_warehouse(
        spark, data_dir, warehouse_dir, [WATERMARKS_TABLE]
    ).update() as draft:
        watermarks = read_watermarks(draft)
        steps = {
            entity.name: partial(
                stage_extract, draft, source, entity, watermarks[entity.name]
            )
            for entity in SOURCE_ENTITIES
        }
        extracts = run_concurrently(spark, steps)

    def classify_changes(entity: Entity) -> DataFrame:
        is_new = F.col("create_dt") > timestamp_ntz_lit(watermarks[entity.name])
        return extracts[entity.name].changes.select(
            *entity_columns(entity),
            "change_ts",
            F.when(is_new, "created").otherwise("updated").alias("change_kind"),
        )

    return union_all(map(classify_changes, SOURCE_ENTITIES))


def advance_watermarks(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Advance each of the five watermarks to its source's latest staged timestamp, if any."""
    tables = open_tables(spark, data_dir)
    source = ExportedSource(tables)
    with open_warehouse(
        spark, data_dir, warehouse_dir, [WATERMARKS_TABLE]
    ).update() as draft:
        watermarks = read_watermarks(draft)
        blacklist_entries = entries_after(
            latest_list(tables["blacklist_sheets"]), watermarks["blacklist"]
        )
        increments = {
            **{
                e.name: (source.changes(e, watermarks[e.name]), "change_ts")
                for e in SOURCE_ENTITIES
            },
            "blacklist": (blacklist_entries, "entry_dt"),
            "transactions": (
                filter_well_formed(tables["transaction_lines"]),
                "trans_date",
            ),
        }
        watermark_updates = union_all(
            df.agg(
                F.lit(name).alias("source_name"),
                timestamp_ntz_lit(watermarks[name]).alias("old_mark"),
                F.count("*").alias("staged_rows"),
                F.coalesce(F.max(time_col), timestamp_ntz_lit(watermarks[name])).alias(
                    "new_mark"
                ),
            )
            for name, (df, time_col) in increments.items()
        )
        watermark_updates = draft.replace("watermark_moves", watermark_updates)
        update_watermarks(
            draft, dict(watermark_updates.select("source_name", "new_mark").collect())
        )
        return watermark_updates
