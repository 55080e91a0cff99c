"""Streaming ingestion and hourly aggregation of transaction file lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from nightledger.functions.measures import sum_amounts, is_rejected
from nightledger.functions.times import HOUR, bucket_start, day_of
from nightledger.model import TRANSACTION_COLUMNS
from nightledger.plans.ingest.transactions import (
    FACT_TABLE,
    QUARANTINE_TABLE,
    filter_new_transactions,
)
from nightledger.session import shuffle_partitions
from nightledger.sources.tables import open_tables, open_warehouse
from nightledger.sources.transaction_files import malformed, filter_well_formed
from nightledger.storage.files import literal_path
from nightledger.storage.warehouse import Draft, Warehouse
from nightledger.streaming.batches import publish_batches
from nightledger.streaming.replay import build_delivery_feed, replay_feeds

INGESTED_TABLE = "ingested_transactions"
STORED_IDS_TABLE = "transaction_ids"
HOURLY_TOTALS_TABLE = "hourly_totals"
LATE_TRANSACTIONS_TABLE = "too_late_transactions"

# Rows are partially aggregated before the shuffle, so a few state partitions suffice at any volume.
HOURLY_STATE_PARTITIONS = 4


def ingest_writer(lines_df: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Append transactions with new IDs to the fact table and quarantine malformed lines.

    Every ID in the fact table is indexed, so duplicates are detected however late they arrive.
    ``ingested_transactions`` records the source file and line of each inserted row.
    """

    def ingest_batch(draft: Draft, batch_df: DataFrame) -> None:
        draft.append(QUARANTINE_TABLE, malformed(batch_df))
        new_df = filter_new_transactions(batch_df, refresh_id_index(draft))
        inserted_df = draft.append(
            INGESTED_TABLE, new_df.select(*TRANSACTION_COLUMNS, "file_name", "line_no")
        )
        draft.append(
            FACT_TABLE, inserted_df.select(*TRANSACTION_COLUMNS), day_of("trans_date")
        )

    return publish_batches(lines_df, warehouse, INGESTED_TABLE, ingest_batch)


def refresh_id_index(draft: Draft) -> DataFrame:
    """Update and return the fact table's ID index, sorted so narrow range lookups skip most data.

    Only newly added fact directories are read, whichever job wrote them. The index is rebuilt if
    the fact table was rewritten.
    """
    indexed_dirs = set(draft.notes.get(STORED_IDS_TABLE, ()))
    current_dirs = set(draft.folders(FACT_TABLE))
    if STORED_IDS_TABLE not in draft or indexed_dirs - current_dirs:
        draft.attach(STORED_IDS_TABLE, "trans_id string")
        indexed_dirs = set()
    if new_dirs := current_dirs - indexed_dirs:
        ids_df = draft.spark.read.schema("trans_id string").parquet(
            *map(literal_path, new_dirs)
        )
        draft.append(STORED_IDS_TABLE, ids_df.orderBy("trans_id"))
    draft.notes[STORED_IDS_TABLE] = sorted(current_dirs)
    return draft[STORED_IDS_TABLE]


def hourly_totals_writers(
    lines_df: DataFrame, warehouse: Warehouse, grace_days: int = 1
) -> tuple[DataStreamWriter, DataStreamWriter]:
    """Return two writers: one upserts hourly totals, the other routes late rows to their own table.

    A row is late if its file is dated more than ``grace_days`` after the transaction. The file date
    is used instead of an event-time watermark, which a single future-dated row would advance. State
    is one row per hour and is never evicted, so closed hours keep counting their late rows.
    """
    transactions_df = filter_well_formed(lines_df)
    is_late = F.datediff("file_date", day_of("trans_date")) > grace_days
    totals_df = transactions_df.groupBy(
        bucket_start(F.col("trans_date"), HOUR).alias("hour_start")
    ).agg(
        F.count_if(~is_late).alias("transactions"),
        F.count_if(~is_late & is_rejected()).alias("rejects"),
        sum_amounts(F.when(~is_late, F.col("amt"))).alias("total_amt"),
        F.count_if(is_late).alias("too_late"),
    )

    def upsert_totals(draft: Draft, batch_df: DataFrame) -> None:
        hourly_df = draft.replace(f"{HOURLY_TOTALS_TABLE}_changed", batch_df)
        if HOURLY_TOTALS_TABLE in draft:
            hourly_df = (
                draft[HOURLY_TOTALS_TABLE]
                .join(hourly_df, "hour_start", "left_anti")
                .unionByName(hourly_df)
            )
        draft.replace(HOURLY_TOTALS_TABLE, hourly_df.hint("rebalance"))

    def append_late_rows(draft: Draft, batch_df: DataFrame) -> None:
        draft.append(LATE_TRANSACTIONS_TABLE, batch_df)

    return (
        publish_batches(
            totals_df, warehouse, HOURLY_TOTALS_TABLE, upsert_totals
        ).outputMode("update"),
        publish_batches(
            transactions_df.filter(is_late),
            warehouse,
            LATE_TRANSACTIONS_TABLE,
            append_late_rows,
        ),
    )


def stream_transactions_ingest(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Replay transaction file lines into the fact table and return the inserted rows."""
    warehouse = open_warehouse(spark, data_dir, warehouse_dir, [FACT_TABLE])
    lines_df = open_tables(spark, data_dir)["transaction_lines"]
    feed = build_delivery_feed(lines_df, warehouse, INGESTED_TABLE)
    replay_feeds([feed], ingest_writer(feed.stream, warehouse))
    return warehouse.snapshot()[INGESTED_TABLE]


def stream_hourly_totals(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Replay transaction file lines through the hourly aggregation and return the totals."""
    tables = open_tables(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    feed = build_delivery_feed(
        tables["transaction_lines"], warehouse, HOURLY_TOTALS_TABLE
    )
    with shuffle_partitions(spark, HOURLY_STATE_PARTITIONS):
        replay_feeds([feed], *hourly_totals_writers(feed.stream, warehouse))
    return warehouse.snapshot()[HOURLY_TOTALS_TABLE]
