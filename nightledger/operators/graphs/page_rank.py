"""Personalised PageRank on a weighted bipartite graph."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightledger.operators.lookups import lookup
from nightledger.operators.rows import union_all
from nightledger.session import estimate_task_count
from nightledger.storage.scratch import materialize

_SIDES = ("left", "right")
_EDGES_PER_TASK = 2_000_000
# A node's edges are salted into buckets of about this weight to spread hub nodes across tasks.
_WEIGHT_PER_SALT_BUCKET = 20_000


def personalised_page_rank(
    edges: DataFrame, seeds: DataFrame, num_steps: int, damping: float
) -> tuple[DataFrame, DataFrame]:
    """Run personalised PageRank on a bipartite graph for a fixed number of steps.

    ``edges`` is a materialized table of ``left, right, weight``, whose weights are counts;
    ``seeds`` has ``node, base`` for every left node. Returns one ``node, score`` DataFrame for the
    left side and one for the right.

    Restart mass propagates the same way at every step, so only the base scores are propagated,
    alternating between sides. A node's final score is a weighted sum of its per-step scores. Edges
    are partitioned once per direction; only the scores are shuffled at each step.
    """
    nodes = [_assign_node_ids(edges, side) for side in _SIDES]
    num_partitions = estimate_task_count(edges, _EDGES_PER_TASK)
    for side, side_nodes in zip(_SIDES, nodes, strict=True):
        node_ids = side_nodes.toDF(side, f"{side}_id", f"{side}_total")
        edges = lookup(edges, node_ids.hint("shuffle_hash"), side).drop(side)
    edges = materialize(edges, "ties")

    seed_nodes = nodes[0].join(seeds.filter("base != 0"), "node")
    scores_by_step = [seed_nodes.selectExpr("id", "total", "base AS score")]
    edges_by_direction = [
        _partition_outgoing_edges(edges, *sides, num_partitions).persist()
        for sides in (_SIDES, _SIDES[::-1])
    ]
    try:
        # Populate the cache first: Spark only uses a cached table's partitioning once it is computed.
        for directed_edges in edges_by_direction:
            directed_edges.count()
        for step in range(num_steps):
            next_scores = _propagate_scores(
                scores_by_step[-1], edges_by_direction[step % 2], damping
            )
            scores_by_step.append(materialize(next_scores, "scores"))
    finally:
        for directed_edges in edges_by_direction:
            directed_edges.unpersist()

    contributions = [
        scores.select(
            "id",
            (F.col("score") * (1 - damping if step < num_steps else 1)).alias("score"),
        )
        for step, scores in enumerate(scores_by_step)
    ]
    return _sum_scores(nodes[0], contributions[::2]), _sum_scores(
        nodes[1], contributions[1::2]
    )


def _assign_node_ids(edges: DataFrame, side: str) -> DataFrame:
    """Return each ``node`` of one side with a compact numeric ``id`` and its ``total`` weight."""
    totals = edges.groupBy(F.col(side).alias("node")).agg(
        F.sum("weight").alias("total")
    )
    return materialize(
        totals.select("node", F.monotonically_increasing_id().alias("id"), "total"),
        "nodes",
    )


def _salt_bucket_count() -> Column:
    return F.floor(F.col("total") / _WEIGHT_PER_SALT_BUCKET) + 1


def _partition_outgoing_edges(
    edges: DataFrame, source_side: str, target_side: str, num_partitions: int
) -> DataFrame:
    """Return the edges in one direction, partitioned by source ``id`` and salt (``lot``)."""
    directed_edges = edges.selectExpr(
        f"{source_side}_id AS id",
        f"{source_side}_total AS total",
        f"{target_side}_id AS target",
        f"{target_side}_total AS target_total",
        "weight",
    )
    salt = F.pmod(F.xxhash64("target"), _salt_bucket_count())
    return (
        directed_edges.withColumn("lot", salt)
        .drop("total")
        .repartition(num_partitions, "id", "lot")
    )


def _propagate_scores(
    scores: DataFrame, outgoing_edges: DataFrame, damping: float
) -> DataFrame:
    """Propagate damped scores along the outgoing edges and sum them per target node."""
    salted_scores = scores.select(
        "id",
        F.explode(F.sequence(F.lit(0), _salt_bucket_count() - 1)).alias("lot"),
        (damping * F.col("score") / F.col("total")).alias("per_weight"),
    )
    # A hash join built on the scores (one row per salt bucket) avoids sorting the edges every step.
    return (
        outgoing_edges.join(salted_scores.hint("shuffle_hash"), ["id", "lot"])
        .groupBy("target", "target_total")
        .agg(F.sum(F.col("per_weight") * F.col("weight")))
        .toDF("id", "total", "score")
    )


def _sum_scores(nodes: DataFrame, contributions: list[DataFrame]) -> DataFrame:
    all_contributions = union_all(
        [nodes.selectExpr("id", "0D AS score"), *contributions]
    )
    scores = all_contributions.groupBy("id").agg(F.sum("score").alias("score"))
    return nodes.join(scores, "id").select("node", "score")
