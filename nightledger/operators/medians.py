"""Exact medians per key, without collecting all of a key's values in one task."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightledger.operators.lookups import lookup
from nightledger.operators.running_sums import with_running_sums


def lower_medians(
    value_counts: DataFrame,
    key: str,
    value_col: str,
    weight_col: str,
    min_weight: int = 1,
) -> DataFrame:
    """Return each key's ``median`` of the bigint ``value_col``, with counts in ``weight_col``.

    For an even number of values, the lower median is used: the smallest value whose cumulative
    weight reaches half the total. Keys with a total weight below ``min_weight`` are omitted.
    """
    totals = value_counts.groupBy(key).agg(F.sum(weight_col).alias("_total"))
    totals = totals.filter(F.col("_total") >= min_weight)
    ranked = with_running_sums(
        value_counts, key, value_col, {"_rank": (F.col(weight_col), 0)}
    )
    upper_half = lookup(ranked, totals, key, "inner", F.expr("2 * _rank >= _total"))
    return upper_half.groupBy(key).agg(F.min(value_col).alias("median"))
