"""Extend the two sequence rules from adjacent transactions to their full time windows."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nightledger.functions.measures import is_rejected, is_successful
from nightledger.functions.rules import CITY_CHANGE_WINDOW, AMOUNT_GUESSING_WINDOW
from nightledger.functions.times import interval_lit, to_micros, duration_to_micros
from nightledger.functions.values import null_as_false
from nightledger.model import TRANSACTION_COLUMNS, TRANSACTION_ORDER
from nightledger.operators.fills import backward_fill
from nightledger.operators.sequences import with_neighbours
from nightledger.operators.time_blocks import explode_time_blocks
from nightledger.plans import links
from nightledger.session import estimate_task_count
from nightledger.sources.tables import open_tables
from nightledger.storage.scratch import materialize

# Each task buffers its transactions in four sort orders at once, using about 1 KB per transaction.
TRANSACTIONS_PER_TASK = 250_000


def amount_guessing_chains(
    spark: SparkSession, data_dir: str, limit: timedelta = AMOUNT_GUESSING_WINDOW
) -> DataFrame:
    """Find full chains of decreasing amounts with two or more rejections followed by a success."""
    attempt = F.struct("trans_date", "amt", "oper_result")
    sequenced = with_neighbours(
        links.get_card_transactions(open_tables(spark, data_dir)),
        ["card_num"],
        TRANSACTION_ORDER,
        {"before": (attempt, -1), "after": (attempt, 1)},
        distinct=True,
    ).withColumn("this", attempt)

    def is_retry(earlier: str, later: str) -> Column:
        return null_as_false(
            is_rejected(f"{earlier}.oper_result")
            & (F.col(f"{later}.amt") < F.col(f"{earlier}.amt"))
            & (
                F.col(f"{later}.trans_date") - F.col(f"{earlier}.trans_date")
                < interval_lit(limit)
            )
        )

    # Few rows belong to a chain, so filter first, then backward-fill each chain's last transaction.
    chain_end = F.when(~F.col("retried"), F.struct(*TRANSACTION_COLUMNS))
    chain_rows = (
        sequenced.withColumn("retried", is_retry("this", "after"))
        .filter(F.col("retried") | is_retry("before", "this"))
        .select(*TRANSACTION_COLUMNS, "retried", chain_end.alias("ending"))
    )
    chains = (
        backward_fill(
            materialize(chain_rows, "runs"), "card_num", TRANSACTION_ORDER, "ending"
        )
        .filter(
            is_successful("ending.oper_result")
            & (F.col("ending.trans_date") - F.col("trans_date") < interval_lit(limit))
        )
        .groupBy("ending")
        .agg(
            F.count_if("retried").alias("rejects"),
            F.min("trans_date").alias("first_dt"),
            F.max("amt").alias("first_amt"),
            F.count_distinct("terminal").alias("terminals"),
        )
    )
    return chains.filter("rejects >= 2").select(
        "ending.trans_id",
        F.col("ending.trans_date").alias("event_dt"),
        "ending.card_num",
        "ending.amt",
        "rejects",
        "first_dt",
        "first_amt",
        "terminals",
    )


def other_city_within_hour(
    spark: SparkSession,
    data_dir: str,
    limit: timedelta = CITY_CHANGE_WINDOW,
    uses_per_task: int = TRANSACTIONS_PER_TASK,
) -> DataFrame:
    """Find transactions whose card was used in another city less than ``limit`` before or after.

    To avoid a pairwise self-join, conflicts are computed as the card's transaction count in the
    window minus its count in the same city. Pre-aggregating by card, timestamp and city bounds the
    rows per time block, even for high-volume cards. The task count scales with the input so that
    each task handles at most about ``uses_per_task`` transactions.
    """
    tables = open_tables(spark, data_dir)
    num_partitions = estimate_task_count(tables["fct_transactions"], uses_per_task)
    transactions = links.get_card_transactions(tables).repartition(
        num_partitions, *TRANSACTION_COLUMNS
    )
    with_city = links.with_city_as_of(transactions.distinct(), tables)
    group_keys = ["card_num", "trans_date", "city"]
    with_city = materialize(
        with_city.filter(F.isnotnull("city")).select("trans_id", *group_keys), "uses"
    )
    with_city = with_city.repartition(num_partitions, *group_keys)
    transaction_counts = (
        with_city.groupBy(*group_keys)
        .agg(F.count("*").alias("uses"))
        .withColumn("tick", to_micros(F.col("trans_date")))
    )
    limit_micros = duration_to_micros(limit)

    def count_in_window(*extra_keys: str) -> Column:
        window = Window.partitionBy("card_num", "block", *extra_keys).orderBy("tick")
        count_through_end, count_before_start = (
            F.sum("uses").over(window.rangeBetween(Window.unboundedPreceding, end))
            for end in (limit_micros - 1, -limit_micros)
        )
        return count_through_end - F.zeroifnull(count_before_start)

    def gap_to_other_city(sort_order) -> Column:
        window = Window.partitionBy("card_num", "block").orderBy(sort_order("tick"))
        is_city_change = F.lag("city").over(window) != F.col("city")
        other_city_time = F.when(is_city_change, F.lag("trans_date").over(window))
        return F.abs(
            F.col("trans_date") - F.last(other_city_time, ignorenulls=True).over(window)
        )

    min_gap = F.least(gap_to_other_city(F.asc), gap_to_other_city(F.desc))
    conflicts = (
        explode_time_blocks(
            transaction_counts, "trans_date", 12 * limit, behind=limit, ahead=limit
        )
        .repartition(num_partitions, "card_num", "block")
        .withColumns(
            {
                "conflicts": count_in_window() - count_in_window("city"),
                "nearest_seconds": min_gap.cast("bigint"),
            }
        )
        .filter("home = block AND conflicts > 0")
    )
    return with_city.join(conflicts, group_keys).select(
        "trans_id", "trans_date", "card_num", "city", "conflicts", "nearest_seconds"
    )
