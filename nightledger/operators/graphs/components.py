"""Connected components."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightledger.operators.lookups import lookup
from nightledger.storage.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every ``node`` of the undirected ``edges (node, other)`` with its ``component``.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node is labelled with the
    lowest-hashing node among itself and its neighbours, and nodes with the same label are merged.
    The graph shrinks by a constant factor per iteration, so even a long chain converges in a
    logarithmic number of iterations.
    """
    mappings = []
    for iteration in count():
        endpoints = edges.select(
            F.explode(F.array("node", "other")).alias("end"), "node", "other"
        )
        min_endpoint = F.least(
            *(
                F.struct(
                    F.xxhash64(col, F.lit(iteration)).alias("rank"),
                    F.col(col).alias("name"),
                )
                for col in ("node", "other")
            )
        )
        mapping = (
            endpoints.groupBy("end")
            .agg(F.min(min_endpoint)["name"])
            .toDF("node", "component")
        )
        mapping = materialize(mapping, "names")
        mappings.append(mapping)
        labelled_edges = lookup(
            lookup(edges, mapping, "node"), mapping.toDF("other", "beside"), "other"
        )
        edges = (
            labelled_edges.filter("component != beside")
            .selectExpr(
                "least(component, beside) AS node",
                "greatest(component, beside) AS other",
            )
            .distinct()
        )
        edges = materialize(edges, "edges")
        if edges.isEmpty():
            break

    labels = mappings.pop()
    for mapping in reversed(mappings):
        labels = lookup(mapping, labels.toDF("component", "final"), "component").select(
            "node", F.coalesce("final", "component").alias("component")
        )
    return labels
