"""Exactly-once micro-batch writes to the warehouse, with watermarks and lookback state."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from nightledger.functions.times import day_of, interval_lit, timestamp_ntz_lit
from nightledger.model import LINE_ORDER
from nightledger.operators.rows import scalar
from nightledger.storage.scratch import scratch_scope
from nightledger.storage.warehouse import Draft, Warehouse

NO_GRACE = timedelta(0)

# Quantile of event dates used to estimate a batch's delivery date when there is no file_date column.
_EVENT_TIME_QUANTILE = 0.99


def get_job_folder(warehouse: Warehouse, job_name: str) -> str:
    """Return the folder for a job's checkpoint, kept in the warehouse as it is invalid without it."""
    return f"{warehouse.root}/streams/{job_name}"


def checkpointed_writer(
    stream: DataFrame, warehouse: Warehouse, job_name: str
) -> DataStreamWriter:
    checkpoint_dir = f"{get_job_folder(warehouse, job_name)}/checkpoint"
    return stream.writeStream.option("checkpointLocation", checkpoint_dir)


def publish_batches(
    stream: DataFrame,
    warehouse: Warehouse,
    job_name: str,
    process_batch: Callable[[Draft, DataFrame], None],
) -> DataStreamWriter:
    """Build a writer that commits each micro-batch atomically.

    The batch ID is committed with the output, making retries idempotent. A batch replayed after a
    restart is skipped if already committed, and otherwise reprocessed in full. Its scratch space
    is freed either way.
    """

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(), warehouse.update() as draft:
            if batch_id > draft.notes.get(f"{job_name}.batch", -1):
                process_batch(draft, batch_df)
                draft.notes[f"{job_name}.batch"] = batch_id

    return checkpointed_writer(stream, warehouse, job_name).foreachBatch(publish_batch)


def run_available_now(*writers: DataStreamWriter) -> None:
    """Resume the writers from their checkpoints, process all available data, and stop."""
    queries = [writer.trigger(availableNow=True).start() for writer in writers]
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def union_with_stored(draft: Draft, table: str, df: DataFrame) -> DataFrame:
    """Union ``df`` with a state table from earlier batches, if it exists."""
    return df.unionByName(draft[table]) if table in draft else df


@dataclass(frozen=True)
class WatermarkInterval:
    """The rows released when a batch advances the watermark from ``since`` to ``until``."""

    rows: DataFrame
    since: datetime
    until: datetime


def advance_watermark(
    draft: Draft,
    watermark_name: str,
    batch_df: DataFrame,
    grace: timedelta,
    time_col: str = "trans_date",
) -> WatermarkInterval:
    """Advance the watermark for a micro-batch and return the rows that are ready to process.

    Batches are expected in event-time order, but rows within a batch may be unordered.

    The watermark lags the maximum event time by ``grace``, ignoring rows dated after the batch's
    ``file_date``. Rows ahead of the watermark are buffered in ``<watermark_name>_ahead``. Late rows,
    at or before the previous watermark, cannot be processed and are appended to ``<watermark_name>_late``.
    """
    watermark_key = f"{watermark_name}.until"
    buffer_table = f"{watermark_name}_ahead"
    event_time = F.col(time_col)
    since = (
        datetime.fromisoformat(draft.notes[watermark_key])
        if watermark_key in draft.notes
        else datetime.min
    )
    estimated_date = F.percentile_approx(day_of(time_col), _EVENT_TIME_QUANTILE)
    batch_date_expr = (
        F.max("file_date") if "file_date" in batch_df.columns else estimated_date
    )
    batch_date, min_time, max_time = batch_df.agg(
        batch_date_expr, F.min(time_col), F.max(time_col)
    ).first()
    if min_time and min_time <= since:
        draft.append(
            f"{watermark_name}_late",
            batch_df.drop(*LINE_ORDER).filter(event_time <= timestamp_ntz_lit(since)),
        )

    pending = union_with_stored(
        draft,
        buffer_table,
        batch_df.drop(*LINE_ORDER).filter(event_time > timestamp_ntz_lit(since)),
    )
    max_valid_time = batch_date and scalar(
        pending.filter(day_of(time_col) <= batch_date), F.max(time_col)
    )
    until = (
        max_valid_time - grace
        if max_valid_time and max_valid_time - since > grace
        else since
    )
    if buffer_table in draft or (max_time and max_time > until):
        draft.replace(
            buffer_table, pending.filter(event_time > timestamp_ntz_lit(until))
        )
    draft.notes[watermark_key] = until.isoformat()
    return WatermarkInterval(
        pending.filter(event_time <= timestamp_ntz_lit(until)), since, until
    )


def union_with_recent(
    draft: Draft, job_name: str, interval: WatermarkInterval, lookback: timedelta
) -> DataFrame:
    """Union an interval's transactions with the preceding ``lookback`` period's, and update that state."""
    transactions = union_with_stored(draft, f"{job_name}_recent", interval.rows)
    is_within_lookback = F.col("trans_date") + interval_lit(
        lookback
    ) > timestamp_ntz_lit(interval.until)
    draft.replace(f"{job_name}_recent", transactions.filter(is_within_lookback))
    return transactions
