"""Anomaly detection for transactions that none of the four fraud rules flags.

Uses the histogram-based outlier score (HBOS; Goldstein and Dengel, 2012): each feature is binned
into bands, and the rarer a band is, the more it adds to the score. The model is a small table of
bands, and every score is reported with its top contributing feature. A missing value is a data
quality issue rather than an anomaly, and adds nothing to the score.
"""

import json

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nightledger.functions.measures import is_successful
from nightledger.functions.times import seconds_between
from nightledger.operators.lookups import lookup
from nightledger.plans.fraud.as_of import evaluate_fraud_rules
from nightledger.sources.tables import Tables, open_tables
from nightledger.storage.scratch import materialize
from nightledger.storage.warehouse import Warehouse

BANDS_TABLE = "anomaly_bands"
SCORES_TABLE = "anomaly_scores"

_OUTPUT_COLUMNS = [
    "trans_id",
    "trans_date",
    "card_num",
    "oper_type",
    "amt",
    "oper_result",
    "city",
]
# Bands are logarithmic, so all values fall in this range.
_BAND_RANGE = range(-64, 65)


def transaction_anomaly_scores(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute an anomaly score and rank for every transaction that no fraud rule flags.

    ``rank_no`` 1 is the most anomalous; equal scores share a rank.
    """
    features = materialize(_build_features(open_tables(spark, data_dir)), "traits")
    with Warehouse(spark, warehouse_dir).update() as draft:
        bands = draft.replace(BANDS_TABLE, _fit_bands(features))
        return draft.replace(
            SCORES_TABLE, _rank_scores(_score_transactions(features, bands))
        )


def _build_features(tables: Tables) -> DataFrame:
    """Return the unflagged transactions with ``traits``, a struct of binned integer features."""
    seconds_since_previous = seconds_between(F.col("previous_dt"), F.col("trans_date"))
    unflagged = evaluate_fraud_rules(tables["fct_transactions"], tables).filter(
        F.isnull("rule_no")
    )
    unflagged = unflagged.select(
        *_OUTPUT_COLUMNS,
        F.log2(1 + F.abs("amt")).alias("size"),
        F.when(F.isnotnull("card_num"), seconds_since_previous).alias("pause"),
        (is_successful() & F.isnotnull("second")).alias("after_reject"),
        F.isnotnull("client_id").alias("known_holder"),
        F.array("card_num", "city").cast("string").alias("haunt"),
    )
    unflagged = materialize(unflagged, "passed")
    card_stats = unflagged.groupBy("card_num").agg(
        F.avg("size").alias("usual"), F.count("*").alias("uses")
    )
    card_city_counts = unflagged.groupBy("haunt").agg(F.count("*").alias("visits"))
    feature_exprs = {
        "amount": F.signum("amt") * F.col("size"),
        "amount_for_card": F.col("size") - F.col("usual") + 0.5,
        "city_for_card": F.log2(F.col("uses") / F.col("visits")),
        "hour": F.hour("trans_date") / 2,
        "pause": F.log(8.0, 1 + F.col("pause")),
        "success_after_reject": F.col("after_reject").cast("int"),
        "known_holder": F.col("known_holder").cast("int"),
    }
    binned_features = F.struct(
        *(F.floor(expr).cast("int").alias(name) for name, expr in feature_exprs.items())
    )
    enriched = lookup(
        lookup(unflagged, card_stats, "card_num"), card_city_counts, "haunt"
    )
    return enriched.select(*_OUTPUT_COLUMNS, binned_features.alias("traits"))


def _fit_bands(features: DataFrame) -> DataFrame:
    """Compute each band's score, ``surprise``: log(feature's highest band count / band count)."""
    unpivoted = features.select("traits.*").unpivot([], None, "trait", "band")
    band_counts = unpivoted.dropna().groupBy("trait", "band").count()
    max_count = F.max("count").over(Window.partitionBy("trait"))
    return band_counts.select(
        "trait", "band", F.log(max_count / F.col("count")).alias("surprise")
    )


def _score_transactions(features: DataFrame, bands: DataFrame) -> DataFrame:
    """Sum each row's feature scores and identify the top contributing feature."""
    band_scores = {
        (feature, band): band_score for feature, band, band_score in bands.collect()
    }

    def score_feature(feature: str) -> Column:
        scores_json = F.lit(
            json.dumps([band_scores.get((feature, band)) for band in _BAND_RANGE])
        )
        band_index = F.col("traits")[feature] - _BAND_RANGE[0]
        return F.zeroifnull(
            F.get(F.from_json(scores_json, "array<double>"), band_index)
        )

    feature_scores = {
        feature: score_feature(feature)
        for feature in features.schema["traits"].dataType.names
    }
    top_position = F.array_position(
        F.array(*feature_scores.values()), F.greatest(*feature_scores.values())
    )
    top_feature = F.element_at(F.lit(list(feature_scores)), top_position.cast("int"))
    score = F.rint(sum(feature_scores.values()) * 1000) / 1000
    return features.select(
        *_OUTPUT_COLUMNS, score.alias("score"), top_feature.alias("main_trait")
    )


def _rank_scores(scored: DataFrame) -> DataFrame:
    """Add ``rank_no`` by ranking the distinct scores rather than the rows.

    Rounding to three decimals leaves under 200,000 scores, so the unpartitioned window stays small.
    """
    higher_scores_window = Window.orderBy(F.desc("score")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    rank_no = 1 + F.zeroifnull(F.sum("count").over(higher_scores_window))
    ranks = scored.groupBy("score").count().select("score", rank_no.alias("rank_no"))
    return scored.join(F.broadcast(ranks), "score").select("rank_no", *scored.columns)
