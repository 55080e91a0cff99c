"""Approximate metrics that trade accuracy for speed, using sketches of bounded size."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightledger.functions.measures import is_successful
from nightledger.functions.times import day_of
from nightledger.model import CLIENTS
from nightledger.operators import bloom
from nightledger.operators.frequent import find_frequent_values
from nightledger.operators.rows import union_all
from nightledger.plans import links
from nightledger.sources.tables import open_tables
from nightledger.storage.warehouse import publish_table

CARD_SKETCHES_TABLE = "active_card_sketches"
BLACKLIST_SUMMARY_TABLE = "blacklist_summary"

# 2**14 HyperLogLog registers: at most 16 KB per sketch, and a standard error of 0.8%.
_SKETCH_PRECISION = 14
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000
# Amounts below this limit round-trip through a double without losing kopeck precision.
_EXACT_DOUBLE_LIMIT = 10**13


def approx_active_cards(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Estimate distinct cards used per city by day and trailing week, from daily HLL sketches."""
    tables = open_tables(spark, data_dir)
    # Hash first, because the sketch would ignore an empty card number.
    sketch = F.hll_sketch_agg(F.xxhash64("card_num"), _SKETCH_PRECISION)
    sketches = (
        links.with_current_city(links.get_card_transactions(tables), tables)
        .filter(F.isnotnull("city"))
        .groupBy("city", day_of("trans_date").alias("trans_day"))
        .agg(sketch.alias("sketch"))
    )
    return estimate_active_cards_from_sketches(
        publish_table(sketches, CARD_SKETCHES_TABLE, warehouse_dir)
    )


def estimate_active_cards_from_sketches(sketches: DataFrame) -> DataFrame:
    """Estimate daily and rolling seven-day distinct card counts using only the stored sketches."""
    estimate = F.hll_sketch_estimate
    return (
        sketches.withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(6))))
        .groupBy("city", F.date_add("trans_day", "age").alias("trans_day"))
        .agg(
            F.max(F.when(F.col("age") == 0, estimate("sketch"))).alias("cards_day"),
            estimate(F.hll_union_agg("sketch")).alias("cards_week"),
        )
        .filter(F.isnotnull("cards_day"))
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 of successful transaction amounts per city and operation type."""
    tables = open_tables(spark, data_dir)
    successful_transactions = tables["fct_transactions"].filter(
        is_successful() & F.isnotnull("amt")
    )
    amount = F.col("amt")
    segment_amounts = links.with_current_city(successful_transactions, tables).select(
        F.struct("city", "oper_type").alias("segment"),
        amount,
        amount.cast("double").alias("value"),
    )
    quantiles = F.percentile_approx(
        "value", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    estimates = (
        segment_amounts.groupBy("segment")
        .agg(F.count("*").alias("transactions"), quantiles.alias("values"))
        .select(
            "segment", "transactions", F.posexplode("values").alias("level", "value")
        )
    )
    # The sketch uses doubles, so look up the exact decimal for the rare amounts losing precision.
    large_amounts = (
        segment_amounts.filter(
            (amount >= _EXACT_DOUBLE_LIMIT) | (amount <= -_EXACT_DOUBLE_LIMIT)
        )
        .groupBy("segment", "value")
        .agg(F.mode("amt", deterministic=True).alias("amt"))
    )
    exact_amount = F.coalesce(amount, F.col("value").try_cast("decimal(18,2)"))
    quantile_cols = (
        F.max(F.when(F.col("level") == i, exact_amount)).alias(name)
        for i, name in enumerate(_QUANTILES)
    )
    return (
        estimates.join(large_amounts, ["segment", "value"], "left")
        .groupBy("segment.city", "segment.oper_type", "transactions")
        .agg(*quantile_cols)
    )


def heavy_hitter_keys(
    spark: SparkSession, data_dir: str, share: float = 0.002
) -> DataFrame:
    """Find the cards and terminals with at least ``share`` of all transactions, in one scan."""
    transactions = open_tables(spark, data_dir)["fct_transactions"]
    heavy_hitters = find_frequent_values(
        transactions.selectExpr("card_num AS card", "terminal"), share
    )
    return heavy_hitters.toDF("key_kind", "key_value", "est_rows", "total_rows")


def blacklist_prescreen(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish a Bloom filter of blacklisted passports and return the clients that may match.

    There are no false negatives. The false positive rate is about 0.1%.
    """
    tables = open_tables(spark, data_dir)
    blacklists = (
        tables[name].select("passport_num")
        for name in ("fct_blacklist", "blacklist_sheets")
    )
    bloom_filter = bloom.summarize(union_all(blacklists), "passport_num")
    bloom_filter = publish_table(bloom_filter, BLACKLIST_SUMMARY_TABLE, warehouse_dir)
    clients = tables[CLIENTS.source].select(CLIENTS.key, "passport_num")
    return bloom.screen(clients, "passport_num", bloom_filter)
