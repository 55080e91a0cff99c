"""Streaming updates to the account and terminal dimensions."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from nightledger.functions.times import timestamp_ntz_lit
from nightledger.functions.values import is_distinct_from
from nightledger.model import ACCOUNTS, OPEN_END, TERMINALS, Entity
from nightledger.operators.rows import collect_distinct_dates
from nightledger.operators.scd2 import add_missing_versions
from nightledger.operators.versions import is_open, with_end_as_string
from nightledger.plans.history.terminals import daily_listings
from nightledger.plans.ingest.extract import validate_unique_keys
from nightledger.sources.operational import changed_after, conform_columns
from nightledger.sources.tables import open_tables, open_warehouse, get_watermark
from nightledger.storage.warehouse import Draft, Warehouse
from nightledger.streaming.batches import publish_batches
from nightledger.streaming.replay import (
    DEFAULT_BATCHES,
    ReplayFeed,
    build_delivery_feed,
    replay_feeds,
)

REGISTRY_TABLE = "terminal_registry"

_REGISTRY_SCHEMA = (
    "terminal_id string, terminal_type string, terminal_city string, terminal_address string, "
    "first_listed date, last_listed date, moves bigint, deleted_flg int"
)


def history_writer(
    source_df: DataFrame, entity: Entity, warehouse: Warehouse, watermark: datetime
) -> DataStreamWriter:
    """Merge source rows that changed after ``watermark`` into the entity's SCD2 history table.

    The watermark is fixed, so micro-batches may arrive in any order. No rows are marked as deleted.
    Closed versions are partitioned separately from open ones and are never reread or rewritten.
    """

    def is_open_partition(day: date) -> bool:
        return day == OPEN_END.date()

    def merge_changes(draft: Draft, changes_df: DataFrame) -> None:
        validate_unique_keys(entity, changes_df)
        merged_df = add_missing_versions(
            draft.days(entity.history, is_open_partition), changes_df, entity
        )
        draft.detach_days(entity.history, is_open_partition)
        partition_date = F.when(is_open(), OPEN_END.date()).otherwise(watermark.date())
        draft.append(entity.history, merged_df, partition_date)

    change_stream = conform_columns(source_df).filter(
        changed_after(timestamp_ntz_lit(watermark))
    )
    return publish_batches(change_stream, warehouse, entity.history, merge_changes)


def registry_writer(snapshots_df: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Maintain each terminal's latest state from daily snapshots, which must not span micro-batches.

    Rows dated on or before the last applied snapshot are appended to ``terminal_registry_late``.
    """

    def update_registry(draft: Draft, batch_df: DataFrame) -> None:
        if REGISTRY_TABLE not in draft:
            draft.attach(REGISTRY_TABLE, _REGISTRY_SCHEMA)
        for day in collect_distinct_dates(batch_df, "file_date"):
            if day.isoformat() > draft.notes.get(f"{REGISTRY_TABLE}.day", ""):
                draft.replace(
                    REGISTRY_TABLE,
                    apply_terminal_snapshot(draft[REGISTRY_TABLE], batch_df, day),
                )
                draft.notes[f"{REGISTRY_TABLE}.day"] = day.isoformat()
            else:
                draft.append(
                    f"{REGISTRY_TABLE}_late", batch_df.filter(F.col("file_date") == day)
                )

    return publish_batches(snapshots_df, warehouse, REGISTRY_TABLE, update_registry)


def apply_terminal_snapshot(
    registry_df: DataFrame, snapshots_df: DataFrame, day: date
) -> DataFrame:
    """Upsert one day's snapshot into the registry and soft-delete terminals missing from it."""
    listings_df = daily_listings(snapshots_df.filter(F.col("file_date") == day)).select(
        TERMINALS.key, F.struct(*TERMINALS.attributes).alias("listing")
    )
    is_listed = F.isnotnull("listing")
    listing = F.col("listing")
    city_changed = F.isnotnull("last_listed") & is_distinct_from(
        listing["terminal_city"], F.col("terminal_city")
    )
    updates = {name: listing[name] for name in TERMINALS.attributes} | {
        "first_listed": F.coalesce("first_listed", F.lit(day)),
        "last_listed": F.lit(day),
        "moves": F.zeroifnull("moves") + city_changed.cast("int"),
    }
    merged_cols = {
        name: F.when(is_listed, value).otherwise(F.col(name))
        for name, value in updates.items()
    }
    return (
        registry_df.join(listings_df, TERMINALS.key, "full")
        .withColumns(merged_cols | {"deleted_flg": (~is_listed).cast("int")})
        .select(*registry_df.columns)
    )


def stream_accounts_history(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
    watermark: datetime | None = None,
) -> DataFrame:
    """Replay source accounts in arbitrary order into their history table and return it."""
    tables = open_tables(spark, data_dir)
    accounts_df = tables[ACCOUNTS.source]
    watermark = watermark or get_watermark(tables, ACCOUNTS.name)
    warehouse = open_warehouse(spark, data_dir, warehouse_dir, [ACCOUNTS.history])
    feed = ReplayFeed(
        accounts_df,
        F.pmod(F.hash("account"), F.lit(batches)),
        warehouse,
        ACCOUNTS.history,
    )
    replay_feeds([feed], history_writer(feed.stream, ACCOUNTS, warehouse, watermark))
    return with_end_as_string(warehouse.snapshot()[ACCOUNTS.history])


def stream_terminal_registry(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Replay the daily terminal snapshots into the registry and return it."""
    tables = open_tables(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    feed = build_delivery_feed(tables["terminal_sheets"], warehouse, REGISTRY_TABLE)
    replay_feeds([feed], registry_writer(feed.stream, warehouse))
    return warehouse.snapshot()[REGISTRY_TABLE]
