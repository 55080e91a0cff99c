"""Pre-load checks and control totals for pending inbox files."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nightledger.functions.measures import sum_amounts
from nightledger.functions.times import DAY, day_of, interval_lit
from nightledger.functions.values import is_distinct_from, matching_labels
from nightledger.model import LINE_ORDER, TRANSACTION_COLUMNS
from nightledger.operators.lookups import lookup
from nightledger.operators.rows import union_all
from nightledger.sources.tables import open_tables
from nightledger.sources.transaction_files import parse_lines, filter_well_formed


def _run_time_agg() -> Column:
    """Aggregate a day's parsed lines to its run time: the first well-formed line's timestamp."""
    return F.min_by("trans_date", F.when(F.isnull("reason"), F.struct(*LINE_ORDER)))


def inbox_batch_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the pending days, whether each is complete, and the run time that its load will use."""
    tables = open_tables(spark, data_dir)
    count_cols = ["transaction_files", "terminal_files", "blacklist_files"]
    transaction_file_count, terminal_file_count, blacklist_file_count = (
        F.count_distinct("file_name").alias(name) for name in count_cols
    )
    batches = (
        parse_lines(tables["transaction_lines"])
        .groupBy("file_date")
        .agg(transaction_file_count, _run_time_agg().alias("run_ts"))
        .join(
            tables["terminal_sheets"].groupBy("file_date").agg(terminal_file_count),
            "file_date",
            "full",
        )
        .join(
            tables["blacklist_sheets"].groupBy("file_date").agg(blacklist_file_count),
            "file_date",
            "full",
        )
        .fillna(0, count_cols)
        .withColumn("is_complete", (F.least(*count_cols) > 0) & F.isnotnull("run_ts"))
    )
    run_no = F.row_number().over(Window.partitionBy("is_complete").orderBy("file_date"))
    return batches.select(
        "file_date",
        *count_cols,
        "run_ts",
        (F.col("run_ts") - interval_lit(DAY)).alias("prev_ts"),
        "is_complete",
        F.when(F.col("is_complete"), run_no).alias("run_no"),
    )


def transaction_file_controls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute control totals per transaction file for reconciliation with its sender."""
    lines = parse_lines(open_tables(spark, data_dir)["transaction_lines"])
    is_well_formed = F.isnull("reason")
    masked_lines = lines.withColumns(
        {
            name: F.when(is_well_formed, F.col(name))
            for name in ("trans_id", "trans_date", "amt")
        }
    )
    return masked_lines.groupBy("file_name").agg(
        F.count_if(F.col("line_no") > 1).alias("data_lines"),
        F.count_if(is_well_formed).alias("good_lines"),
        F.count_if(F.col("reason") != "header").alias("bad_lines"),
        F.count_distinct("trans_id").alias("distinct_ids"),
        sum_amounts().alias("total_amt"),
        F.min("trans_date").alias("first_dt"),
        F.max("trans_date").alias("last_dt"),
        F.count_if(day_of("trans_date") < F.col("file_date")).alias("late_lines"),
        F.count_if(day_of("trans_date") > F.col("file_date")).alias("early_lines"),
    )


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of transaction arrival delays in days, to choose a grace period.

    Future-dated lines have a negative delay. ``share_arrived`` is the cumulative share of lines
    up to and including the row's delay.
    """
    lines = filter_well_formed(open_tables(spark, data_dir)["transaction_lines"])
    delays = lines.groupBy(
        F.datediff("file_date", day_of("trans_date")).alias("delay_days")
    ).agg(F.count("*").alias("lines"), sum_amounts().alias("total_amt"))
    # Unpartitioned windows are safe here: there is only one row per distinct delay in days.
    cumulative_window = Window.orderBy("delay_days")
    total_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative_share = F.sum("lines").over(cumulative_window) / F.sum("lines").over(
        total_window
    )
    return delays.withColumn("share_arrived", cumulative_share)


def duplicate_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ids delivered more than once, and the columns in which the duplicates differ."""
    tables = open_tables(spark, data_dir)
    sources = {
        True: tables["fct_transactions"],
        False: filter_well_formed(tables["transaction_lines"]),
    }
    all_transactions = union_all(
        df.select(*TRANSACTION_COLUMNS, F.lit(is_stored).alias("stored"))
        for is_stored, df in sources.items()
    )
    # Duplicates are rare, so find them by id alone before comparing full rows.
    duplicate_ids = all_transactions.groupBy("trans_id").count().filter("count > 1")
    variants = (
        lookup(all_transactions, duplicate_ids, "trans_id", "left_semi")
        .groupBy(*TRANSACTION_COLUMNS)
        .agg(
            F.count_if("stored").alias("stored"),
            F.count_if(~F.col("stored")).alias("inbox"),
        )
    )
    # Wrap each value in a struct so that min and max do not ignore nulls.
    mismatch_conditions = {
        name: is_distinct_from(F.min(F.struct(name)), F.max(F.struct(name)))
        for name in TRANSACTION_COLUMNS[1:]
    }
    return variants.groupBy("trans_id").agg(
        F.sum("stored").alias("stored_rows"),
        F.sum("inbox").alias("inbox_rows"),
        F.count("*").alias("variants"),
        F.array_join(matching_labels(mismatch_conditions), ",").alias("differing"),
    )
