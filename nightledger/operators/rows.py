"""Helpers for unions, deduplication by key, and moving small values to and from the driver."""

import json
from collections.abc import Iterable, Sequence
from datetime import date
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from nightledger.functions.values import sort_key

_COPIES_PER_CHUNK = 50_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames with the same columns by name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key. Partial aggregation reduces hot keys before the shuffle."""
    return _select_per_key(F.min_by, df, keys, order_by)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key. Partial aggregation reduces hot keys before the shuffle."""
    return _select_per_key(F.max_by, df, keys, order_by)


def _select_per_key(
    agg_func, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    non_key_struct = F.struct(*(name for name in df.columns if name not in keys))
    selected_df = df.groupBy(*keys).agg(
        agg_func(non_key_struct, sort_key(order_by)).alias("picked")
    )
    return selected_df.select(*keys, "picked.*")


def count_copies(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Count each distinct row of two same-schema DataFrames as ``old_copies`` and ``new_copies``."""
    combined_df = old_df.withColumn("_is_old", F.lit(True)).union(
        new_df.withColumn("_is_old", F.lit(False))
    )
    return combined_df.groupBy(*old_df.columns).agg(
        F.expr("count_if(_is_old) AS old_copies"),
        F.expr("count_if(NOT _is_old) AS new_copies"),
    )


def repeat_rows(df: DataFrame, num_copies: Column) -> DataFrame:
    """Repeat each row ``num_copies`` times. Large counts are spread across tasks in chunks."""
    chunks = F.sequence(num_copies, F.lit(1), F.lit(-_COPIES_PER_CHUNK))
    copies = F.array_repeat(
        F.lit(True), F.least("_left", F.lit(_COPIES_PER_CHUNK)).cast("int")
    )
    return (
        df.filter(num_copies > 0)
        .withColumn("_left", F.explode(chunks))
        .repartition(df.sparkSession.sparkContext.defaultParallelism)
        .withColumn("_copy", F.explode(copies))
        .select(*df.columns)
    )


def scalar(df: DataFrame, agg_expr: Column) -> Any:
    """Evaluate one aggregate over all rows and return its value."""
    return df.agg(agg_expr).first()[0]


def collect_distinct_dates(df: DataFrame, column: str) -> list[date]:
    """Collect the distinct dates of a date or timestamp column in ascending order."""
    dates_df = df.select(F.col(column).cast("date")).distinct()
    return sorted(day for (day,) in dates_df.collect())


def literal_rows(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Build a small control DataFrame from one literal, so reading it needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    rows_json = json.dumps(
        [dict(zip(struct_type.names, row, strict=True)) for row in rows], default=str
    )
    rows_array = F.from_json(
        F.lit(rows_json), ArrayType(struct_type), {"mode": "FAILFAST"}
    )
    return spark.range(1, numPartitions=1).select(F.inline(rows_array))
