"""Exact turnover by day, city and operation type."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightledger.functions.measures import (
    sum_amounts,
    is_rejected,
    sum_successful_amounts,
)
from nightledger.functions.times import day_of, start_of_day, timestamp_ntz_lit
from nightledger.operators.rows import collect_distinct_dates
from nightledger.plans.ingest.transactions import FACT_TABLE, filter_new_transactions
from nightledger.plans.links import with_city_as_of
from nightledger.sources.tables import TableFolder, open_tables
from nightledger.storage.files import FileSystem
from nightledger.storage.scratch import materialize
from nightledger.storage.warehouse import (
    Draft,
    Snapshot,
    Warehouse,
    day_of_folder,
    publish_table,
)

DAILY_TOTALS_TABLE = "daily_totals"
# Totals of the fact table alone. Also the key of the note listing the folders they cover.
FACT_TOTALS_TABLE = "fact_daily_totals"


def turnover_rollup(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write turnover and rejections by city, operation type and day, with subtotals.

    ``level_no`` is the number of those three dimensions that a row is grouped by.
    """
    tables = open_tables(spark, data_dir)
    rollup_cols = ["city", "oper_type", "trans_day"]
    level_no = len(rollup_cols) - sum(
        F.grouping(name).cast("int") for name in rollup_cols
    )
    mart = (
        with_city_as_of(tables["fct_transactions"].distinct(), tables)
        .withColumn("trans_day", day_of("trans_date"))
        .rollup(*rollup_cols)
        .agg(
            level_no.alias("level_no"),
            F.count("*").alias("transactions"),
            F.count_if(is_rejected()).alias("rejects"),
            F.count_distinct("card_num").alias("cards"),
            sum_successful_amounts().alias("success_amt"),
        )
        .select(
            "level_no", *rollup_cols, "transactions", "rejects", "cards", "success_amt"
        )
    )
    return publish_table(mart, "turnover", warehouse_dir)


def daily_totals_restatement(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Add new inbox transactions to the daily totals, restating days with late-arriving data.

    The fact table's totals are refreshed and published first. Both steps are incremental: they
    recompute and overwrite only the days that have changed.
    """
    tables = open_tables(spark, data_dir)
    fact = tables["fct_transactions"]
    trans_day = F.col("trans_day")
    warehouse = Warehouse(spark, warehouse_dir)
    with warehouse.update() as draft:
        _aggregate_changed_days(draft, tables)
        draft.share(
            DAILY_TOTALS_TABLE, draft[FACT_TOTALS_TABLE].schema, FACT_TOTALS_TABLE
        )

    added_totals = _compute_added_totals(
        filter_new_transactions(tables["transaction_lines"], fact)
    )
    added_totals = materialize(added_totals, "additions")
    affected_days = collect_distinct_dates(added_totals, "trans_day")
    restated = (
        draft.days(FACT_TOTALS_TABLE, lambda day: day in affected_days)
        .unionByName(added_totals, allowMissingColumns=True)
        .groupBy("trans_day")
        .agg(
            F.zeroifnull(F.sum("old_rows")).alias("old_rows"),
            sum_amounts("old_amt").alias("old_amt"),
            F.sum("new_rows").alias("new_rows"),
            sum_amounts("new_amt").alias("new_amt"),
            F.sum("late_rows").alias("late_rows"),
            F.max("max_delay_days").alias("max_delay_days"),
        )
    )
    with warehouse.update() as draft:
        draft.detach_days(DAILY_TOTALS_TABLE, lambda day: day in affected_days)
        draft.append(DAILY_TOTALS_TABLE, restated, trans_day)
        return draft[DAILY_TOTALS_TABLE]


def _aggregate_changed_days(draft: Draft, tables: Snapshot | TableFolder) -> None:
    """Recompute totals for the days whose partition folders were added or removed.

    A change to an unpartitioned folder can affect any day, so it forces a full refresh.
    """
    previous_stamps = draft.notes.get(FACT_TOTALS_TABLE, {})
    current_stamps = {
        folder: _get_modification_stamp(draft.spark, folder)
        for folder in tables.folders(FACT_TABLE)
    }
    changed_days = {
        day_of_folder(folder)
        for folder, _ in previous_stamps.items() ^ current_stamps.items()
    }
    if None in changed_days or FACT_TOTALS_TABLE not in draft:
        draft.replace(
            FACT_TOTALS_TABLE,
            _compute_baseline_totals(tables[FACT_TABLE]),
            F.col("trans_day"),
        )
    elif changed_days:
        transactions = tables.days(FACT_TABLE, lambda day: day in changed_days).filter(
            (F.col("trans_date") >= timestamp_ntz_lit(start_of_day(min(changed_days))))
            & day_of("trans_date").isin(changed_days)
        )
        draft.detach_days(FACT_TOTALS_TABLE, lambda day: day in changed_days)
        draft.append(
            FACT_TOTALS_TABLE,
            _compute_baseline_totals(transactions),
            F.col("trans_day"),
        )
    draft.notes[FACT_TOTALS_TABLE] = current_stamps


def _get_modification_stamp(spark: SparkSession, folder: str) -> str:
    """Return the folder's modification time, or an empty string for a day partition.

    Day partitions are immutable, but an unpartitioned table can be overwritten in place.
    """
    return (
        ""
        if day_of_folder(folder)
        else str(FileSystem(spark, folder).info(folder).modified)
    )


def _compute_baseline_totals(fact: DataFrame) -> DataFrame:
    """Compute the daily totals before any restatement, with equal old and new values."""
    grouped_by_day = fact.distinct().groupBy(day_of("trans_date").alias("trans_day"))
    return grouped_by_day.agg(
        F.count("*").alias("old_rows"),
        sum_amounts().alias("old_amt"),
        F.count("*").alias("new_rows"),
        sum_amounts().alias("new_amt"),
        F.lit(0).cast("bigint").alias("late_rows"),
        F.lit(0).alias("max_delay_days"),
    )


def _compute_added_totals(lines: DataFrame) -> DataFrame:
    delay_days = F.greatest(F.datediff("file_date", day_of("trans_date")), F.lit(0))
    return lines.groupBy(day_of("trans_date").alias("trans_day")).agg(
        F.count("*").alias("new_rows"),
        sum_amounts().alias("new_amt"),
        F.count_if(delay_days > 0).alias("late_rows"),
        F.max(delay_days).alias("max_delay_days"),
    )
