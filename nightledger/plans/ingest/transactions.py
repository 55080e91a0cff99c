"""Load, upsert and rewrite the transaction fact table."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightledger.functions.measures import sum_amounts
from nightledger.functions.times import day_of
from nightledger.functions.values import is_distinct_from, sort_key
from nightledger.model import LINE_ORDER, TRANSACTION_COLUMNS, TRANSACTION_ORDER
from nightledger.operators.lookups import anti_join, lookup
from nightledger.operators.rows import first_per_key, scalar
from nightledger.session import run_concurrently
from nightledger.sources.inbox import Delivery, Inbox
from nightledger.sources.tables import open_tables, open_warehouse
from nightledger.sources.transaction_files import (
    ClassifiedLines,
    malformed,
    read_transactions,
    filter_well_formed,
)
from nightledger.storage.scratch import materialize, scratch_scope
from nightledger.storage.warehouse import Draft, Warehouse, publish_table
from nightledger.storage.watermarks import update_watermarks

FACT_TABLE = "fct_transactions"
QUARANTINE_TABLE = "quarantined_lines"

# Key of the note listing the last committed load's input files, in case it stops before archiving.
CONSUMED_FILES_TABLE = "consumed_files"


def append_lines(draft: Draft, lines: ClassifiedLines) -> datetime | None:
    """Append well-formed lines to the fact table, quarantine the rest; return the max timestamp.

    Duplicate and late-arriving transactions are neither merged nor filtered out. Each row is
    written to the partition for its transaction date.
    """
    transactions = lines.transactions.select(*TRANSACTION_COLUMNS)
    steps = {
        "fact": lambda: draft.append(FACT_TABLE, transactions, day_of("trans_date")),
        "quarantine": lambda: draft.append(QUARANTINE_TABLE, lines.malformed),
        "newest": lambda: scalar(transactions, F.max("trans_date")),
    }
    return run_concurrently(draft.spark, steps)["newest"]


def read_delivered_lines(deliveries: Sequence[Delivery]) -> ClassifiedLines:
    paths_by_day = {
        delivery.day: delivery.paths("transaction_lines") for delivery in deliveries
    }
    return read_transactions(deliveries[0].spark, paths_by_day)


def filter_new_transactions(lines: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the first well-formed line for each ``trans_id`` that is not in ``existing``.

    Existing ids are semi-joined to the incoming ids first, so a small batch never shuffles them
    all. The range filter skips files that hold only ids outside the incoming range.
    """
    deduplicated = materialize(
        first_per_key(filter_well_formed(lines), ["trans_id"], LINE_ORDER), "lines"
    )
    id_range = deduplicated.agg(F.min("trans_id"), F.max("trans_id")).first()
    candidate_ids = existing.select("trans_id").filter(
        F.col("trans_id").between(*id_range)
    )
    matched_ids = lookup(
        candidate_ids, deduplicated.select("trans_id"), "trans_id", "left_semi"
    )
    return anti_join(deduplicated, matched_ids, "trans_id")


def archive_consumed_files(inbox: Inbox, warehouse: Warehouse) -> None:
    """Archive any input files of the last committed load that are still in the inbox."""
    inbox.archive(warehouse.snapshot().notes.get(CONSUMED_FILES_TABLE, ()))


def load_transaction_files(inbox: Inbox, warehouse: Warehouse) -> DataFrame:
    """Append pending transaction files to the fact table, archive them, and return the table."""
    archive_consumed_files(inbox, warehouse)
    deliveries = inbox.deliveries(lambda file: file.kind == "transaction_lines")
    if deliveries:
        with scratch_scope(), warehouse.update() as draft:
            max_trans_date = append_lines(draft, read_delivered_lines(deliveries))
            update_watermarks(draft, {"transactions": max_trans_date})
            draft.notes[CONSUMED_FILES_TABLE] = inbox.receipts(deliveries)
        archive_consumed_files(inbox, warehouse)
    return warehouse.snapshot()[FACT_TABLE]


def transactions_quarantine(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Validate inbox lines before a load; quarantine malformed ones with location and reason."""
    lines = open_tables(spark, data_dir)["transaction_lines"]
    return publish_table(malformed(lines), "inbox_quarantine", warehouse_dir)


def transactions_upsert(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert inbox lines into the fact table, keeping only the last delivered version of each id.

    ``outcome`` indicates whether a row was inserted, updated or kept.
    """
    lines = open_tables(spark, data_dir)["transaction_lines"]

    def get_latest_versions(
        df: DataFrame, order_cols: list[str], alias: str
    ) -> DataFrame:
        latest = F.max_by(F.struct(*TRANSACTION_COLUMNS), sort_key(order_cols))
        return df.groupBy("trans_id").agg(latest.alias(alias))

    outcome = (
        F.when(F.isnull("stored"), "inserted")
        .when(
            F.isnotnull("sent") & is_distinct_from(F.col("sent"), F.col("stored")),
            "updated",
        )
        .otherwise("kept")
    )
    with open_warehouse(spark, data_dir, warehouse_dir, [FACT_TABLE]).update() as draft:
        fact = draft[FACT_TABLE]
        merged = (
            get_latest_versions(fact, TRANSACTION_ORDER, "stored")
            .join(
                get_latest_versions(filter_well_formed(lines), LINE_ORDER, "sent"),
                "trans_id",
                "full",
            )
            .select(
                F.coalesce("sent", "stored").alias("winner"), outcome.alias("outcome")
            )
            .select("winner.*", "outcome")
        )
        malformed_lines = malformed(lines)
        if QUARANTINE_TABLE in draft:
            malformed_lines = malformed_lines.exceptAll(draft[QUARANTINE_TABLE])
        draft.append(QUARANTINE_TABLE, malformed_lines)
        outcomes = draft.replace("merged_transactions", merged, day_of("trans_date"))
        draft.share(FACT_TABLE, fact.schema, "merged_transactions")
        return outcomes


def transactions_fact_rewrite(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Deduplicate the fact table and partition it by day; return daily totals before and after."""
    trans_day = day_of("trans_date")

    def compute_daily_totals(fact: DataFrame, suffix: str) -> DataFrame:
        return fact.groupBy(trans_day.alias("trans_day")).agg(
            F.count("*").alias(f"rows_{suffix}"), sum_amounts().alias(f"amt_{suffix}")
        )

    with open_warehouse(spark, data_dir, warehouse_dir, [FACT_TABLE]).update() as draft:
        original = draft[FACT_TABLE]
        deduplicated = draft.replace(FACT_TABLE, original.distinct(), trans_day)
    return (
        compute_daily_totals(original, "before")
        .join(compute_daily_totals(deduplicated, "after"), "trans_day", "full")
        .select("trans_day", "rows_before", "rows_after", "amt_before", "amt_after")
    )
