"""Multi-source shortest paths."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightledger.operators.lookups import anti_join, lookup
from nightledger.operators.rows import union_all
from nightledger.storage.scratch import materialize, scratch_scope

_HOPS_PER_CHECKPOINT = 3


def find_nearest_sources(memberships: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each reachable ``node`` with its nearest ``source`` and the distance in ``hops``.

    Ties go to the smallest source. Nodes are adjacent if they share a group in
    ``memberships (node, group)``. The breadth-first search traverses the groups, which avoids a
    pairwise join of their members. It checkpoints every few hops, prunes the memberships of nodes
    behind the frontier, and stops when the frontier is empty.
    """
    # Give each node a zero-cost singleton group (a self-loop) so that it retains its best distance.
    group_edges = memberships.selectExpr(
        "node", "concat('+', `group`) AS way", "1 AS cost"
    )
    nodes = memberships.select("node").union(sources.select("node")).distinct()
    self_loops = nodes.selectExpr("node", "concat('=', node) AS way", "0 AS cost")
    nearest = F.min(F.struct("hops", "source")).alias("nearest")

    def expand_one_hop(reached: DataFrame, edges: DataFrame) -> DataFrame:
        group_distances = (
            lookup(edges, reached, "node", "inner").groupBy("way").agg(nearest)
        )
        candidates = lookup(edges, group_distances, "way", "inner").selectExpr(
            "node", "nearest.hops + cost AS hops", "nearest.source"
        )
        return (
            candidates.groupBy("node")
            .agg(nearest)
            .select("node", "nearest.source", "nearest.hops")
        )

    with scratch_scope() as scope:
        edges, settled_dfs = group_edges.union(self_loops), []
        reached = sources.selectExpr("node", "node AS source", "0 AS hops")
        for max_hops in count(_HOPS_PER_CHECKPOINT, _HOPS_PER_CHECKPOINT):
            edges = materialize(edges, "ways")
            for _ in range(_HOPS_PER_CHECKPOINT):
                reached = expand_one_hop(reached, edges)
            reached = materialize(reached, "reached")
            settled_dfs.append(reached.filter(F.col("hops") < max_hops))
            reached = reached.filter(F.col("hops") == max_hops)
            if reached.isEmpty():
                return scope.outlive(union_all(settled_dfs), "distances")
            edges = anti_join(edges, settled_dfs[-1], "node")
