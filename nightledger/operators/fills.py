"""Backward-fill nulls per key without sending all rows of a hot key to one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nightledger.functions.values import sort_key
from nightledger.operators.slices import plan_slices


def backward_fill(
    df: DataFrame, key: str, order_by: Sequence[str], column: str
) -> DataFrame:
    """Replace each null in ``column`` with the key's next non-null value, at any distance.

    ``df`` should be materialized. ``key`` must be non-null, and ``order_by`` (ascending, nulls
    last) must have no ties. Rows after a key's last non-null value stay null.

    Hot keys are split into slices that are filled independently. Trailing nulls in a slice take
    the first non-null value from the following slices.
    """
    row_sort_key = sort_key([key, *order_by])
    slice_plan = plan_slices(df, [key], row_sort_key)
    if not slice_plan.cuts:
        return _fill_within_partition(df, [key], order_by, column)

    sliced = slice_plan.count_borders(df, row_sort_key, "_slice")
    first_value = F.min_by(column, F.when(F.isnotnull(column), row_sort_key))
    desc_window = Window.partitionBy(key).orderBy(F.desc("_slice"))
    later_slices = desc_window.rowsBetween(Window.unboundedPreceding, -1)
    fill_values = (
        sliced.filter(slice_plan.is_busy())
        .groupBy(key, "_slice")
        .agg(first_value.alias("_first"))
        .select(
            key,
            "_slice",
            F.last("_first", ignorenulls=True).over(later_slices).alias("_sequel"),
        )
    )
    # Safe to broadcast: there is one fill value per slice, and the number of slices is capped.
    return (
        _fill_within_partition(sliced, [key, "_slice"], order_by, column)
        .join(F.broadcast(fill_values), [key, "_slice"], "left")
        .withColumn(column, F.coalesce(column, "_sequel"))
        .select(*df.columns)
    )


def _fill_within_partition(
    df: DataFrame, partition_by: Sequence[str], order_by: Sequence[str], column: str
) -> DataFrame:
    desc_window = Window.partitionBy(*partition_by).orderBy(
        *map(F.desc_nulls_first, order_by)
    )
    running_window = desc_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return df.withColumn(column, F.last(column, ignorenulls=True).over(running_window))
