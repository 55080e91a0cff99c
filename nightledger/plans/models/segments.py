"""Cluster cards into behavioural segments."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nightledger.functions.measures import is_nighttime, is_rejected
from nightledger.operators.rows import literal_rows
from nightledger.plans.links import get_card_transactions
from nightledger.session import run_concurrently
from nightledger.sources.tables import open_tables
from nightledger.storage.warehouse import Draft, Snapshot, Warehouse

CARD_FEATURES_TABLE = "card_habits"
SCALING_TABLE = "segment_scaling"
CENTROIDS_TABLE = "segment_centres"

_SCALING_SCHEMA = "feature string, mean double, spread double"
_CENTROIDS_SCHEMA = "segment int, centre array<double>"
# k-means converges to a local optimum, so keep the best of several initializations.
_NUM_INITIALIZATIONS = 3
# A standard deviation below this is floating-point noise, so the feature is treated as constant.
_MIN_STDDEV = 1e-9


def card_behaviour_segments(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    segments: int = 5,
    min_transactions: int = 5,
) -> DataFrame:
    """Segment cards by behaviour with k-means and store the centroids and scaling parameters."""
    transactions = get_card_transactions(open_tables(spark, data_dir))
    with Warehouse(spark, warehouse_dir).update() as draft:
        features = draft.replace(
            CARD_FEATURES_TABLE, build_card_features(transactions, min_transactions)
        )
        fit_segments(draft, features.drop("card_num"), segments)
        return features.withColumn("segment", predict_segment(draft))


def build_card_features(transactions: DataFrame, min_transactions: int) -> DataFrame:
    """Compute each card's mean log amount and its withdrawal, deposit, night and reject shares.

    Cards with fewer than ``min_transactions`` distinct transactions are excluded.
    """
    share_conditions = {
        "withdraw_share": F.col("oper_type") == "WITHDRAW",
        "deposit_share": F.col("oper_type") == "DEPOSIT",
        "night_share": is_nighttime(),
        "reject_share": is_rejected(),
    }
    return (
        transactions.distinct()
        .groupBy("card_num")
        .agg(
            F.count("*").alias("transactions"),
            F.avg(F.log1p(F.abs(F.zeroifnull("amt")))).alias("log_amt"),
            *(
                (F.count_if(cond) / F.count("*")).alias(name)
                for name, cond in share_conditions.items()
            ),
        )
        .filter(F.col("transactions") >= min_transactions)
        .drop("transactions")
    )


def fit_segments(draft: Draft, features: DataFrame, segments: int) -> None:
    """Fit k-means on standardized features and store the scaling parameters and centroids."""
    spark = draft.spark
    moments = features.agg(
        *(F.array(F.avg(n), F.stddev_pop(n)) for n in features.columns)
    ).first()
    scaling = [
        (name, mean, stddev)
        for name, (mean, stddev) in zip(features.columns, moments, strict=True)
        if stddev and stddev > _MIN_STDDEV
    ]
    draft.replace(SCALING_TABLE, literal_rows(spark, scaling, _SCALING_SCHEMA))

    centroids = [[]]
    if scaling:
        points = features.select(
            array_to_vector(F.array(*_standardize_features(scaling))).alias("features")
        )
        estimators = (
            KMeans(k=segments, maxIter=100, tol=5e-3, seed=seed)
            for seed in range(_NUM_INITIALIZATIONS)
        )
        fit_steps = {
            estimator.uid: partial(estimator.fit, points) for estimator in estimators
        }
        best_model = min(
            run_concurrently(spark, fit_steps).values(),
            key=lambda model: model.summary.trainingCost,
        )
        centroids = sorted(
            centroid.tolist() for centroid in best_model.clusterCenters()
        )
    draft.replace(
        CENTROIDS_TABLE, literal_rows(spark, enumerate(centroids), _CENTROIDS_SCHEMA)
    )


def predict_segment(model: Snapshot) -> Column:
    """Return the segment whose stored centroid is nearest to the row's standardized features."""
    point = _standardize_features(model[SCALING_TABLE].collect())

    def squared_distance(centroid: list[float]) -> Column:
        return sum(
            (
                (value - coord) ** 2
                for value, coord in zip(point, centroid, strict=True)
            ),
            F.lit(0.0),
        )

    distances = F.array(
        *(
            squared_distance(centroid)
            for _, centroid in sorted(model[CENTROIDS_TABLE].collect())
        )
    )
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def _standardize_features(scaling: list[tuple[str, float, float]]) -> list[Column]:
    return [(F.col(name) - mean) / stddev for name, mean, stddev in scaling]
