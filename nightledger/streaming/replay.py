"""Utilities for replaying a stored table into a streaming job as micro-batches."""

from collections.abc import Sequence
from datetime import date
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from nightledger.functions.times import day_of
from nightledger.operators.rows import collect_distinct_dates
from nightledger.storage.files import literal_path
from nightledger.storage.warehouse import Warehouse
from nightledger.streaming.batches import run_available_now, get_job_folder

DEFAULT_BATCHES = 3

# (feed generation, batch number within that generation)
Batch = tuple[int, int]


class ReplayFeed:
    """Stages a table as batches next to a job's checkpoint; ``stream`` reads the released batches.

    ``batch_col`` assigns each row an integer batch number. Each batch is a directory of any number
    of files, released with a single rename. An existing feed is resumed: rows added to the table
    since then form a new generation, whose batches follow those of earlier generations.
    """

    def __init__(
        self, df: DataFrame, batch_col: Column, warehouse: Warehouse, name: str
    ):
        self._files = warehouse.files
        self._waiting = f"{get_job_folder(warehouse, name)}/waiting"
        self._released = f"{get_job_folder(warehouse, name)}/released"
        self._files.make_folder(self._released)
        generation = len(self._files.names(self._waiting, "*"))
        self.resumed = generation > 0
        if (new_df := self._not_fed(df, batch_col) if self.resumed else df) is not None:
            staging_dir = f"{self._waiting}-{uuid4().hex}"
            new_df.withColumn("batch", batch_col).write.partitionBy("batch").parquet(
                staging_dir
            )
            if not self._files.names(staging_dir, "batch=*"):
                new_df.write.parquet(f"{staging_dir}/batch=0")
            self._files.move(staging_dir, f"{self._waiting}/{generation}")
        reader = df.sparkSession.readStream.schema(df.schema)
        self.stream = reader.parquet(f"{literal_path(self._released)}/*")

    def waiting(self) -> dict[Batch, str]:
        """Return the directory of each batch that has not been released yet."""
        return {
            (
                int(generation),
                int(name.partition("=")[2]),
            ): f"{self._waiting}/{generation}/{name}"
            for generation in self._files.names(self._waiting, "*")
            for name in self._files.names(f"{self._waiting}/{generation}", "batch=*")
        }

    def release(self, batch: Batch) -> None:
        if batch_dir := self.waiting().get(batch):
            self._files.move(batch_dir, "{}/{}_{}".format(self._released, *batch))

    def _not_fed(self, df: DataFrame, batch_col: Column) -> DataFrame | None:
        """Return rows not yet in any generation, comparing only batches whose checksums differ."""
        released_dirs = (
            f"{self._released}/{name}"
            for name in self._files.names(self._released, "*")
        )
        batch_dirs = map(literal_path, [*released_dirs, *self.waiting().values()])
        staged_df = df.sparkSession.read.schema(df.schema).option(
            "recursiveFileLookup", True
        )
        staged_df = staged_df.parquet(*batch_dirs)
        checksum = F.sum(
            F.xxhash64(F.to_json(F.struct(*df.columns))).cast("decimal(28)")
        )
        source_checksums, staged_checksums = (
            set(side.groupBy(batch_col).agg(checksum).collect())
            for side in (df, staged_df)
        )
        if changed_batches := [
            batch_no for batch_no, _ in source_checksums - staged_checksums
        ]:
            return df.filter(batch_col.isin(changed_batches)).exceptAll(
                staged_df.filter(batch_col.isin(changed_batches))
            )
        return None


def replay_feeds(feeds: Sequence[ReplayFeed], *writers: DataStreamWriter) -> None:
    """Release the feeds' batches in order, stopping and resuming the job between batches."""
    if any(feed.resumed for feed in feeds):
        run_available_now(*writers)
    for batch in sorted(set().union(*(feed.waiting() for feed in feeds))):
        for feed in feeds:
            feed.release(batch)
        run_available_now(*writers)


def build_delivery_feed(df: DataFrame, warehouse: Warehouse, name: str) -> ReplayFeed:
    """Build a feed of rows from delivered files, with one batch per ``file_date``."""
    return ReplayFeed(df, F.unix_date("file_date"), warehouse, name)


def build_transaction_feed(
    df: DataFrame, warehouse: Warehouse, name: str, num_batches: int
) -> ReplayFeed:
    """Build a feed of transactions split on day boundaries into at most ``num_batches`` batches."""
    return build_ordered_feed(
        df, "trans_date", compute_batch_start_dates(df, num_batches), warehouse, name
    )


def compute_batch_start_dates(
    transactions_df: DataFrame, num_batches: int
) -> list[date]:
    """Return the start date of each batch after the first, splitting the days roughly evenly."""
    days = collect_distinct_dates(transactions_df, "trans_date")
    return sorted(
        {days[len(days) * i // num_batches] for i in range(1, num_batches) if days}
    )


def build_ordered_feed(
    df: DataFrame,
    time_col: str,
    start_dates: Sequence[date],
    warehouse: Warehouse,
    name: str,
) -> ReplayFeed:
    """Build a feed split at ``start_dates``, setting each row's ``file_date`` to its event date."""
    batch_col = F.lit(0).cast("long") + sum(
        (day_of(time_col) >= start).cast("int") for start in start_dates
    )
    return ReplayFeed(
        df.withColumn("file_date", day_of(time_col)), batch_col, warehouse, name
    )
