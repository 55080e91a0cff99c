"""Card sessionization and reject burst detection on a transaction stream ordered by event time.

Each job appends finalized results to its output table and stores open sessions or windows in a
second table, ``<name>_open``, which is overwritten on every micro-batch.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from nightledger.functions.measures import (
    sum_amounts,
    is_rejected,
    sum_successful_amounts,
)
from nightledger.functions.rules import AMOUNT_GUESSING_WINDOW
from nightledger.functions.times import (
    HOUR,
    bucket_number,
    interval_lit,
    timestamp_ntz_lit,
)
from nightledger.operators.time_blocks import session_start
from nightledger.sources.tables import open_tables
from nightledger.storage.scratch import materialize
from nightledger.storage.warehouse import Draft, Snapshot, Warehouse
from nightledger.streaming.batches import (
    NO_GRACE,
    advance_watermark,
    publish_batches,
    union_with_recent,
    union_with_stored,
)
from nightledger.streaming.replay import (
    DEFAULT_BATCHES,
    build_transaction_feed,
    replay_feeds,
)

SESSIONS_TABLE = "card_sessions"
BURSTS_TABLE = "reject_bursts"

_SLIDE_DURATION = HOUR / 4


def read_closed_and_open_results(snapshot: Snapshot, table: str) -> DataFrame:
    """Return the union of a job's finalized and open results."""
    return snapshot[table].unionByName(snapshot[f"{table}_open"])


def sessions_writer(
    transactions: DataFrame,
    warehouse: Warehouse,
    gap: timedelta = AMOUNT_GUESSING_WINDOW,
    grace: timedelta = NO_GRACE,
) -> DataStreamWriter:
    """Build a writer that sessionizes transactions by card. Inactivity of ``gap`` or more ends a session."""

    def update_sessions(draft: Draft, batch_df: DataFrame) -> None:
        interval = advance_watermark(draft, SESSIONS_TABLE, batch_df, grace)
        partial_sessions = (
            interval.rows.distinct()
            .groupBy(
                "card_num", bucket_number(F.col("trans_date"), gap).alias("bucket")
            )
            .agg(
                F.min("trans_date").alias("first_dt"),
                F.max("trans_date").alias("last_dt"),
                F.count("*").alias("transactions"),
                F.count_if(is_rejected()).alias("rejects"),
                sum_successful_amounts().alias("success_amt"),
            )
        )
        sessions = (
            union_with_stored(
                draft, f"{SESSIONS_TABLE}_open", partial_sessions.drop("bucket")
            )
            .withColumn("first_dt", session_start("card_num", gap))
            .groupBy("card_num", "first_dt")
            .agg(
                F.max("last_dt").alias("last_dt"),
                F.sum("transactions").alias("transactions"),
                F.sum("rejects").alias("rejects"),
                sum_amounts("success_amt").alias("success_amt"),
            )
        )
        is_closed = F.col("last_dt") + interval_lit(gap) <= timestamp_ntz_lit(
            interval.until
        )
        _write_closed_and_open_results(draft, SESSIONS_TABLE, sessions, is_closed)

    return publish_batches(
        transactions.filter(F.isnotnull("card_num")),
        warehouse,
        SESSIONS_TABLE,
        update_sessions,
    )


def detect_reject_bursts(transactions: DataFrame, min_rejects: int = 3) -> DataFrame:
    """Find sliding windows in which a terminal rejected at least half of its transactions.

    Windows last one hour and slide by 15 minutes. Few reach ``min_rejects``, so the input is
    prefiltered to those candidate windows before the full aggregation.
    """
    join_keys = ["terminal", "quarter"]
    bucketed = transactions.withColumn(
        "quarter", bucket_number(F.col("trans_date"), _SLIDE_DURATION)
    )
    sliding_window = F.window("trans_date", "1 hour", "15 minutes")
    first_bucket = bucket_number(F.col("window.start"), _SLIDE_DURATION)
    window_buckets = F.sequence(first_bucket, first_bucket + 3)
    candidates = (
        transactions.filter(is_rejected())
        .groupBy("terminal", sliding_window)
        .count()
        .filter(F.col("count") >= min_rejects)
        .select("terminal", F.explode(window_buckets).alias("quarter"))
    )
    return (
        bucketed.join(materialize(candidates, "candidates"), join_keys, "left_semi")
        .drop("quarter")
        .distinct()
        .groupBy("terminal", sliding_window["start"].alias("window_start"))
        .agg(
            F.count("*").alias("transactions"),
            F.count_if(is_rejected()).alias("rejects"),
            F.count_distinct(F.when(is_rejected(), F.col("card_num"))).alias(
                "rejected_cards"
            ),
        )
        .filter(
            (F.col("rejects") >= min_rejects)
            & (2 * F.col("rejects") >= F.col("transactions"))
        )
    )


def reject_bursts_writer(
    transactions: DataFrame, warehouse: Warehouse, grace: timedelta = NO_GRACE
) -> DataStreamWriter:
    """Build a writer that runs ``detect_reject_bursts`` to flag possible card testing or faulty terminals."""

    def update_bursts(draft: Draft, batch_df: DataFrame) -> None:
        interval = advance_watermark(draft, BURSTS_TABLE, batch_df, grace)
        end = F.col("window_start") + interval_lit(HOUR)
        bursts = detect_reject_bursts(
            union_with_recent(draft, BURSTS_TABLE, interval, HOUR)
        )
        was_open = end > timestamp_ntz_lit(interval.since)
        is_closed = end <= timestamp_ntz_lit(interval.until)
        _write_closed_and_open_results(
            draft, BURSTS_TABLE, bursts.filter(was_open), is_closed
        )

    return publish_batches(
        transactions.filter(F.isnotnull("terminal")),
        warehouse,
        BURSTS_TABLE,
        update_bursts,
    )


def _write_closed_and_open_results(
    draft: Draft, table: str, results: DataFrame, is_closed: Column
) -> None:
    results = materialize(results, table)
    draft.append(table, results.filter(is_closed))
    draft.replace(f"{table}_open", results.filter(~is_closed))


def stream_card_sessions(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Replay the stored transactions and return all card sessions."""
    tables = open_tables(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    feed = build_transaction_feed(
        tables["fct_transactions"], warehouse, SESSIONS_TABLE, batches
    )
    replay_feeds([feed], sessions_writer(feed.stream, warehouse))
    return read_closed_and_open_results(warehouse.snapshot(), SESSIONS_TABLE)


def stream_terminal_reject_bursts(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Replay the stored transactions and return the one-hour windows with reject bursts."""
    tables = open_tables(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    feed = build_transaction_feed(
        tables["fct_transactions"], warehouse, BURSTS_TABLE, batches
    )
    replay_feeds([feed], reject_bursts_writer(feed.stream, warehouse))
    return read_closed_and_open_results(warehouse.snapshot(), BURSTS_TABLE)
