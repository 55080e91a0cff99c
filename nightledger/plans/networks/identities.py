"""Link clients that share a current or historical passport or phone number."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightledger.model import CLIENTS
from nightledger.operators.graphs.components import connected_components
from nightledger.operators.graphs.distances import find_nearest_sources
from nightledger.operators.lookups import semi_join, lookup
from nightledger.sources.tables import open_tables
from nightledger.storage.scratch import materialize

# A passport or phone number with more holders than this is a placeholder, not a real link.
MAX_HOLDERS = 20


def find_shared_identifiers(history: DataFrame, max_holders: int) -> DataFrame:
    """Return one row per client (``node``) and shared passport or phone number (``group``).

    ``first_holder`` is the minimum client ID in the group.
    """
    id_columns = ("passport_num", "phone")
    identifiers = (
        F.when(F.col(name) != "", F.concat(F.lit(f"{name} "), name))
        for name in id_columns
    )
    memberships = history.select(CLIENTS.key, F.explode(F.array(*identifiers))).toDF(
        "node", "group"
    )
    memberships = memberships.dropna().distinct()
    shared_identifiers = (
        memberships.groupBy("group")
        .agg(F.count("*").alias("holders"), F.min("node").alias("first_holder"))
        .filter(F.col("holders").between(2, max_holders))
    )
    return lookup(memberships, shared_identifiers, "group", "inner")


def client_identity_clusters(
    spark: SparkSession, data_dir: str, max_holders: int = MAX_HOLDERS
) -> DataFrame:
    """Cluster clients transitively by shared identifiers to detect duplicates and fraud rings."""
    history = open_tables(spark, data_dir)[CLIENTS.history]
    # Linking every holder to the first yields the same components as linking all pairs.
    edges = find_shared_identifiers(history, max_holders).selectExpr(
        "node", "first_holder AS other"
    )
    edges = materialize(edges.filter("node != other"), "edges")
    members = materialize(connected_components(edges), "members")
    clusters = members.groupBy("component").agg(
        F.min("node").alias("cluster_id"), F.count("*").alias("cluster_size")
    )
    linked_clients = lookup(members, clusters, "component").withColumnRenamed(
        "node", CLIENTS.key
    )
    return (
        history.select(CLIENTS.key)
        .distinct()
        .join(linked_clients, CLIENTS.key, "left")
        .select(
            CLIENTS.key,
            F.coalesce("cluster_id", CLIENTS.key).alias("cluster_id"),
            F.coalesce("cluster_size", F.lit(1)).alias("cluster_size"),
        )
    )


def blacklist_link_distance(
    spark: SparkSession, data_dir: str, max_holders: int = MAX_HOLDERS
) -> DataFrame:
    """Count the shared-identifier hops from each client to the nearest blacklisted client."""
    tables = open_tables(spark, data_dir)
    history = tables[CLIENTS.history]
    blacklisted = semi_join(history, tables["fct_blacklist"], "passport_num")
    distances = find_nearest_sources(
        find_shared_identifiers(history, max_holders).select("node", "group"),
        blacklisted.select(F.col(CLIENTS.key).alias("node")).distinct(),
    )
    return distances.selectExpr("node AS client_id", "hops", "source AS nearest_listed")
