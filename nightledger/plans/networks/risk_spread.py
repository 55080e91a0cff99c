"""Risk propagation over the bipartite graph of cards and terminals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightledger.operators.graphs.page_rank import personalised_page_rank
from nightledger.operators.lookups import semi_join, lookup
from nightledger.operators.rows import scalar, union_all
from nightledger.plans import links
from nightledger.session import estimate_task_count
from nightledger.sources.tables import open_tables
from nightledger.storage.scratch import materialize

_TRANSACTIONS_PER_TASK = 500_000


def card_terminal_risk_spread(
    spark: SparkSession, data_dir: str, steps: int = 20, damping: float = 0.85
) -> DataFrame:
    """Score all cards and terminals with personalised PageRank seeded from blacklisted holders.

    Those holders' cards share a total score of 1. In each iteration, every node propagates the
    ``damping`` fraction of its score, weighted by transaction count; the rest returns to the seeds.
    """
    tables = open_tables(spark, data_dir)
    edge_keys = ["card_num", "terminal"]
    transactions = tables["fct_transactions"]
    num_partitions = estimate_task_count(transactions, _TRANSACTIONS_PER_TASK)
    # Repartition by edge so that deduplication and aggregation share one shuffle.
    deduplicated = (
        transactions.dropna(subset=edge_keys)
        .repartition(num_partitions, *edge_keys)
        .distinct()
    )
    edges = deduplicated.groupBy(*edge_keys).count().toDF("left", "right", "weight")
    edges = materialize(edges, "ties")

    blacklisted = semi_join(
        links.get_current_holders(tables), tables["fct_blacklist"], "passport_num"
    )
    cards = edges.selectExpr("left AS node").distinct()
    cards = lookup(
        cards, blacklisted.selectExpr("card_num AS node", "1D AS suspect"), "node"
    ).fillna(0)
    cards = materialize(cards, "cards")
    seeds = cards.withColumn(
        "base", F.col("suspect") / (scalar(cards, F.sum("suspect")) or 1)
    )

    scores_by_kind = zip(
        ("card", "terminal"),
        personalised_page_rank(edges, seeds, steps, damping),
        strict=True,
    )
    return union_all(
        scores.select(
            F.lit(kind).alias("node_kind"), F.col("node").alias("node_id"), "score"
        )
        for kind, scores in scores_by_kind
    )
