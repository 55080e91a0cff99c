"""Predict each transaction's rejection probability so that unexpected successes can be reviewed.

The model is a logistic regression on amount, operation type, time of day and target-encoded card
and terminal rejection rates. The encodings are stored as tables to scale to any number of cards.
"""

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nightledger.functions.measures import is_nighttime, is_rejected, is_successful
from nightledger.functions.values import null_as_false
from nightledger.operators.lookups import lookup
from nightledger.operators.rows import literal_rows, scalar
from nightledger.sources.tables import open_tables
from nightledger.sources.transaction_files import filter_well_formed
from nightledger.storage.scratch import materialize
from nightledger.storage.warehouse import Draft, Snapshot, Warehouse

WEIGHTS_TABLE = "reject_model_weights"
SCORES_TABLE = "reject_scores"
METRICS_TABLE = "reject_model_quality"

_ENCODING_TABLES = {
    "card_num": "reject_model_cards",
    "terminal": "reject_model_terminals",
}
# Pseudo-count that smooths each card's or terminal's rejection rate towards the base rate.
_SMOOTHING_WEIGHT = 20
# Amounts above this are more likely to be data entry errors than large transactions.
_AMOUNT_CAP = 500_000
_MAX_LOG_ODDS = 12.0


def reject_probability_model(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Train on stored transactions, score the incoming lines and save the evaluation metrics."""
    tables = open_tables(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    with warehouse.update() as draft:
        train_model(draft, tables["fct_transactions"])
    with warehouse.update() as draft:
        scored = score(draft, filter_well_formed(tables["transaction_lines"]))
        columns = ("file_name", "line_no", "trans_id", "p_reject")
        scored = draft.replace(SCORES_TABLE, scored.select(*columns, "oper_result"))
        draft.replace(METRICS_TABLE, evaluate_model(draft, scored))
    return scored.select(*columns)


def train_model(draft: Draft, transactions: DataFrame) -> None:
    """Fit the model and store its weights and the card and terminal encoding tables."""
    labelled = _with_label(transactions)
    base_rate = scalar(labelled, (F.count_if(is_rejected()) + 0.5) / (F.count("*") + 1))
    for key, table in _ENCODING_TABLES.items():
        counts = labelled.groupBy(key).agg(
            F.count("*").alias("seen"), F.sum("label").alias("lost")
        )
        draft.replace(table, counts)

    # Features are rounded, so the rows aggregate into a bounded number of weighted examples.
    features = _with_features(draft, labelled, base_rate, own_label=F.col("label"))
    examples = materialize(features.groupBy("features", "label").count(), "examples")
    names = examples.schema["features"].dataType.names
    weights = dict.fromkeys(names, 0.0) | {
        "intercept": math.log(base_rate / (1 - base_rate))
    }
    if scalar(examples, F.count_distinct("label")) == 2:
        vectors = VectorAssembler(inputCols=names, outputCol="features").transform(
            examples.select("features.*", "label", "count")
        )
        model = LogisticRegression(weightCol="count", regParam=1e-4, tol=1e-4).fit(
            vectors
        )
        weights = dict(
            zip(names, model.coefficients, strict=True), intercept=model.intercept
        )
    # The last digits depend on summation order, so round them off to make training reproducible.
    weights = {term: round(weight, 5) for term, weight in weights.items()}
    weights["base_rate"] = base_rate
    draft.replace(
        WEIGHTS_TABLE,
        literal_rows(draft.spark, weights.items(), "term string, weight double"),
    )


def score(model: Snapshot, transactions: DataFrame) -> DataFrame:
    """Add the stored model's ``p_reject`` prediction without using the transaction's outcome."""
    weights = dict(model[WEIGHTS_TABLE].collect())
    df = _with_features(model, transactions, weights.pop("base_rate"))
    intercept = weights.pop("intercept")
    log_odds = intercept + sum(
        F.col("features")[name] * w for name, w in weights.items()
    )
    clipped = F.greatest(F.least(log_odds, F.lit(_MAX_LOG_ODDS)), F.lit(-_MAX_LOG_ODDS))
    return df.withColumn("p_reject", 1 / (1 + F.exp(-clipped))).drop("features")


def evaluate_model(model: Snapshot, scored: DataFrame) -> DataFrame:
    """Return one row with the line count, model log loss, base-rate log loss and ROC AUC."""
    labelled = _with_label(scored)

    def log_loss(probability: Column) -> Column:
        return -F.avg(
            F.log(F.when(is_rejected(), probability).otherwise(1 - probability))
        )

    base_rate = F.lit(dict(model[WEIGHTS_TABLE].collect())["base_rate"])
    metrics = labelled.agg(
        F.count("*"), log_loss(F.col("p_reject")), log_loss(base_rate)
    ).first()
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="p_reject")
    auc = evaluator.evaluate(labelled) if metrics[0] else None
    schema = (
        "lines bigint, log_loss double, base_log_loss double, area_under_roc double"
    )
    return literal_rows(model.spark, [(*metrics, auc)], schema)


def _with_label(transactions: DataFrame) -> DataFrame:
    return transactions.filter(is_successful() | is_rejected()).withColumn(
        "label", is_rejected().cast("int")
    )


def _with_features(
    model: Snapshot, df: DataFrame, base_rate: float, own_label: Column | None = None
) -> DataFrame:
    """Add the ``features`` struct. In training, pass ``own_label`` for leave-one-out encoding."""
    total = F.zeroifnull("seen")
    rejected = F.zeroifnull("lost")
    if own_label is not None:
        total = F.zeroifnull(F.col("seen") - 1)
        rejected = F.zeroifnull(F.col("lost") - own_label)
    rate = (rejected + _SMOOTHING_WEIGHT * base_rate) / (total + _SMOOTHING_WEIGHT)
    for key, table in _ENCODING_TABLES.items():
        df = lookup(df, model[table], key).withColumn(
            f"{key}_odds", F.log(rate / (1 - rate))
        )
        df = df.drop("seen", "lost")

    is_valid_amount = null_as_false(F.abs("amt").between(0.01, _AMOUNT_CAP))
    features = {
        "log_amount": F.when(is_valid_amount, F.log1p(F.abs("amt"))).otherwise(0),
        "odd_amount": ~is_valid_amount,
        "withdrawal": null_as_false(F.col("oper_type") == "WITHDRAW"),
        "deposit": null_as_false(F.col("oper_type") == "DEPOSIT"),
        "night": is_nighttime(),
        **{f"{key}_odds": F.col(f"{key}_odds") for key in _ENCODING_TABLES},
    }
    rounded = (
        (F.rint(value.cast("double") * 10) / 10).alias(n)
        for n, value in features.items()
    )
    return df.withColumn("features", F.struct(*rounded)).drop(*features)
