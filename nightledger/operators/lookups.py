"""Skew-tolerant joins from a large table to a lookup table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "left",
    condition: Column | None = None,
) -> DataFrame:
    """Join on ``key`` in a form that lets adaptive query execution (AQE) split skewed partitions.

    Spark broadcasts ``lookup_df`` if it is small at runtime. Otherwise it splits skewed partitions,
    unless the operator before or after the join shares its partitioning, as an aggregation by the
    same key would. Joining on derived copies of the key prevents that sharing.
    """
    join_key = F.concat(key, F.lit(""))
    keyed_df = lookup_df.withColumn("_key", join_key).drop(key)
    keys_match = join_key == F.col("_key")
    return df.join(
        keyed_df, keys_match if condition is None else keys_match & condition, how
    ).drop("_key")


def semi_join(df: DataFrame, other_df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key occurs in ``other_df``."""
    return lookup(df, other_df.select(key).distinct(), key, "left_semi")


def anti_join(df: DataFrame, other_df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key is null or does not occur in ``other_df``."""
    return lookup(df, other_df.select(key).distinct(), key, "left_anti")
