"""Per-key running sums that spread hot keys across tasks."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nightledger.operators.slices import SlicePlan, plan_slices
from nightledger.storage.scratch import materialize

# Output column -> (value to sum, delay). The range frame ends at the row's order value minus delay.
RunningSumSpecs = Mapping[str, tuple[Column, int]]


def with_running_sums(
    df: DataFrame,
    key: str,
    order_col: str,
    specs: RunningSumSpecs,
    outline: DataFrame | None = None,
) -> DataFrame:
    """Add running sums ordered by the bigint ``order_col``. Neither it nor ``key`` may be null.

    Each new column sums its value over the key's rows whose ``order_col`` is at most the current
    row's minus the delay, or is 0 if there are none. A trailing-window sum is the difference of two
    sums with different delays, at a constant cost per row.

    Hot keys are summed per slice, and each slice is offset by the total of the preceding slices.
    ``outline`` is a cheaper DataFrame to plan the slices from, with a similar distribution of
    ``key`` and ``order_col``.
    """
    values_df = df.withColumns({name: value for name, (value, _) in specs.items()})
    delays = {name: delay for name, (_, delay) in specs.items()}
    slice_plan = plan_slices(
        df if outline is None else outline, [key], F.struct(key, order_col)
    )
    if slice_plan.has_crowd:
        # Rows tied on key and order value cannot be split. They share their sums, so pre-aggregate.
        aggregated_df = values_df.groupBy(key, order_col).agg(
            *(F.sum(name).alias(name) for name in specs)
        )
        aggregated_specs = {
            name: (F.col(name), delay) for name, delay in delays.items()
        }
        summed_df = with_running_sums(
            materialize(aggregated_df, "places"), key, order_col, aggregated_specs
        )
        summed_df = df.join(materialize(summed_df, "sums"), [key, order_col])
    elif slice_plan.cuts:
        summed_df = _sum_in_slices(values_df, key, order_col, delays, slice_plan)
    else:
        summed_df = _sum_within_partition(values_df, [key], order_col, delays)
    return summed_df.select(*values_df.columns)


def _sum_within_partition(
    df: DataFrame, partition_cols: list[str], order_col: str, delays: Mapping[str, int]
) -> DataFrame:
    window = Window.partitionBy(*partition_cols).orderBy(order_col)

    def running_sum(name: str) -> Column:
        frame = window.rangeBetween(Window.unboundedPreceding, -delays[name])
        return F.coalesce(F.sum(name).over(frame), F.lit(0))

    return df.withColumns({name: running_sum(name) for name in delays})


def _sum_in_slices(
    df: DataFrame,
    key: str,
    order_col: str,
    delays: Mapping[str, int],
    slice_plan: SlicePlan,
) -> DataFrame:
    # Each row contributes to the slice that contains its order value plus the delay.
    slice_col_by_delay = {
        delay: f"_due_{n}" for n, delay in enumerate(sorted({0, *delays.values()}))
    }
    for delay, slice_col in slice_col_by_delay.items():
        position = F.struct(key, (F.col(order_col) + delay).alias(order_col))
        df = slice_plan.count_borders(df, position, slice_col)
    contributions = {
        name: F.when(F.col("_slice") == F.col(slice_col_by_delay[delay]), F.col(name))
        for name, delay in delays.items()
    }
    slice_ids = F.array_distinct(F.array(*slice_col_by_delay.values()))
    sliced_df = df.withColumn("_slice", F.explode(slice_ids)).withColumns(contributions)

    preceding_slices = (
        Window.partitionBy(key)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset = F.struct(
        *(F.sum(name).over(preceding_slices).alias(name) for name in delays)
    )
    slice_offsets = (
        sliced_df.filter(slice_plan.is_busy())
        .groupBy(key, "_slice")
        .agg(*(F.sum(name).alias(name) for name in delays))
        .select(key, "_slice", offset.alias("_opening"))
    )
    # The offsets are safe to broadcast: there is one row per slice, and the slice count is capped.
    return (
        _sum_within_partition(
            sliced_df.repartition(key, "_slice"), [key, "_slice"], order_col, delays
        )
        .filter(F.col("_slice") == F.col(slice_col_by_delay[0]))
        .join(F.broadcast(slice_offsets), [key, "_slice"], "left")
        .withColumns(
            {name: F.col(name) + F.zeroifnull(f"_opening.{name}") for name in delays}
        )
    )
