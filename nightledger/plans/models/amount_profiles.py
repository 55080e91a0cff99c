"""Per-card amount profiles and detection of unusually large incoming transactions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nightledger.functions.measures import is_successful
from nightledger.operators.lookups import lookup
from nightledger.operators.medians import lower_medians
from nightledger.plans.links import get_card_transactions
from nightledger.sources.tables import open_tables
from nightledger.sources.transaction_files import filter_well_formed
from nightledger.storage.scratch import materialize
from nightledger.storage.warehouse import publish_table

PROFILES_TABLE = "card_amount_profiles"


def card_amount_outliers(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    deviations: int = 10,
    min_transactions: int = 10,
) -> DataFrame:
    """Publish card profiles; return lines more than ``deviations`` MADs above the card's median."""
    tables = open_tables(spark, data_dir)
    profiles = build_amount_profiles(get_card_transactions(tables), min_transactions)
    profiles = publish_table(profiles, PROFILES_TABLE, warehouse_dir)
    excess = F.col("amt") - F.col("median_amt")
    mad = F.col("mad_amt")
    score = (excess.cast("double") / mad.cast("double")).alias("score")
    line_cols = ("file_name", "line_no", "trans_id", "card_num", "amt")
    return (
        lookup(
            filter_well_formed(tables["transaction_lines"]),
            profiles,
            "card_num",
            "inner",
        )
        .filter((mad > 0) & (excess > deviations * mad))
        .select(*line_cols, "median_amt", "mad_amt", score)
    )


def build_amount_profiles(transactions: DataFrame, min_transactions: int) -> DataFrame:
    """Compute each card's exact median amount and median absolute deviation (MAD).

    Only successful transactions with a positive amount are included.
    """
    amount_counts = (
        transactions.filter(is_successful() & (F.col("amt") > 0))
        .distinct()
        .groupBy("card_num", (F.col("amt") * 100).cast("bigint").alias("kopecks"))
        .count()
    )
    amount_counts = materialize(amount_counts, "amounts")
    medians = lower_medians(
        amount_counts, "card_num", "kopecks", "count", min_transactions
    )
    medians = materialize(medians.withColumnRenamed("median", "usual"), "medians")
    abs_deviations = lookup(amount_counts, medians, "card_num", "inner").select(
        "card_num", "count", F.abs(F.col("kopecks") - F.col("usual")).alias("distance")
    )
    mads = lower_medians(
        materialize(abs_deviations, "distances"), "card_num", "distance", "count"
    )
    return medians.join(mads, "card_num").select(
        "card_num",
        _kopecks_to_roubles("usual").alias("median_amt"),
        _kopecks_to_roubles("median").alias("mad_amt"),
    )


def _kopecks_to_roubles(kopecks_col: str) -> Column:
    return (F.col(kopecks_col).cast("decimal(20,0)") / 100).cast("decimal(18,2)")
