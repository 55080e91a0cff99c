"""Compute card velocity features over trailing time windows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightledger.functions.measures import MONEY_TOTAL_TYPE, is_rejected
from nightledger.functions.times import DAY, HOUR, to_micros, duration_to_micros
from nightledger.functions.values import null_as_false
from nightledger.model import TRANSACTION_ORDER
from nightledger.operators.running_sums import with_running_sums
from nightledger.operators.sequences import with_neighbours
from nightledger.plans.links import get_card_transactions
from nightledger.sources.tables import open_tables


def card_velocity_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing 1-hour and 24-hour card activity for each transaction.

    Each metric is the running sum of values entering the window minus that of values leaving it.
    For the distinct terminal count, a terminal enters on its first use after a gap of at least
    24 hours and leaves 24 hours after its last use before the next such gap.
    """
    transactions = get_card_transactions(open_tables(spark, data_dir))
    transactions = transactions.withColumn("tick", to_micros(F.col("trans_date")))
    sequenced = with_neighbours(
        transactions,
        ["card_num", "terminal"],
        TRANSACTION_ORDER,
        {"last_use": ("tick", -1), "next_use": ("tick", 1)},
        distinct=True,
    )
    hour_micros = duration_to_micros(HOUR)
    day_micros = duration_to_micros(DAY)
    terminal_entry_flag, terminal_exit_flag = (
        (
            F.isnotnull("terminal")
            & ~null_as_false(
                F.abs(F.col(neighbour_column) - F.col("tick")) < day_micros
            )
        ).cast("int")
        for neighbour_column in ("last_use", "next_use")
    )
    one = F.lit(1)
    rejected_flag = is_rejected().cast("int")
    amount = F.col("amt")
    feature_specs = {
        "count_1h": (one, one, hour_micros),
        "count_24h": (one, one, day_micros),
        "rejects_24h": (rejected_flag, rejected_flag, day_micros),
        "amt_24h": (amount, amount, day_micros),
        "terminals_24h": (terminal_entry_flag, terminal_exit_flag, day_micros),
    }
    sum_specs = {}
    for name, (entry_value, exit_value, window_micros) in feature_specs.items():
        sum_specs |= {
            f"{name}_in": (entry_value, 0),
            f"{name}_out": (exit_value, window_micros),
        }
    running_sums = with_running_sums(
        sequenced, "card_num", "tick", sum_specs, outline=transactions
    )
    feature_columns = (
        (F.col(f"{name}_in") - F.col(f"{name}_out")).alias(name)
        for name in feature_specs
    )
    features = running_sums.select(
        "trans_id", "trans_date", "card_num", *feature_columns
    )
    return features.withColumn("amt_24h", F.col("amt_24h").cast(MONEY_TOTAL_TYPE))
