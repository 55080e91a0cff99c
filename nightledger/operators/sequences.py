"""Per-key LEAD and LAG that spread hot keys across tasks.

A hot key's slices overlap: rows near a split point are replicated to both sides, so every row's
neighbours are in its own slice. The result is exact, and the rows are shuffled once.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nightledger.functions.values import sort_key
from nightledger.operators.lookups import lookup
from nightledger.operators.rows import repeat_rows
from nightledger.operators.slices import SlicePlan, plan_slices
from nightledger.session import estimate_task_count

# Output column -> (value, row offset). An offset of 1 is the next row, and -2 is two rows back.
NeighbourSpecs = Mapping[str, tuple[Column | str, int]]

_ROWS_PER_TASK = 400_000


@dataclass(frozen=True)
class SequencedRows:
    """Rows with lead/lag columns that retain the window's partitioning and sort order."""

    _sliced: DataFrame
    _slicing: SlicePlan

    @property
    def rows(self) -> DataFrame:
        return self._sliced.drop("_slice")

    def lookup(
        self, lookup_df: DataFrame, condition: Column | None = None
    ) -> DataFrame:
        """Left-join on the key, replicating ``lookup_df`` per slice to avoid reshuffling the rows."""
        (key,) = self._slicing.keys
        if self._slicing.has_crowd:
            return lookup(self.rows, lookup_df, key, condition=condition)
        join_conditions = [
            F.col(key) == F.col("_key"),
            *([] if condition is None else [condition]),
        ]
        if self._slicing.cuts:
            lookup_df = lookup_df.withColumn(
                "_key_slice", F.explode(self._slicing.slices_of(key))
            )
            join_conditions.append(F.col("_slice") == F.col("_key_slice"))
        joined_df = self._sliced.join(
            lookup_df.withColumnRenamed(key, "_key"), join_conditions, "left"
        )
        return joined_df.drop("_slice", "_key", "_key_slice")


@dataclass(frozen=True)
class PartitionLayout:
    """A fixed partitioning by key and slice, for recomputing lead/lag columns as a table grows.

    Rows that are partitioned once and persisted can be unioned with later rows, windowed and joined
    to a lookup table without another shuffle. Rows used to plan the layout must not be removed.
    """

    _slicing: SlicePlan
    _order: Sequence[str]
    _neighbours: NeighbourSpecs
    _tasks: int

    @property
    def keys(self) -> list[str]:
        """The partitioning columns."""
        return [*self._slicing.keys, "_slice"]

    def slice_rows(self, df: DataFrame) -> DataFrame:
        """Assign each row to its slice and replicate it to any overlapping slices."""
        return _explode_into_slices(df, self._slicing, self._order)

    def slice_details(self, lookup_df: DataFrame) -> DataFrame:
        """Replicate each lookup row to every slice of its key."""
        (key,) = self._slicing.keys
        return lookup_df.withColumn("_slice", F.explode(self._slicing.slices_of(key)))

    def deal(self, sliced_df: DataFrame) -> DataFrame:
        """Repartition sliced input or lookup rows according to this layout."""
        return sliced_df.repartition(self._tasks, *self.keys)

    def has_room_for(self, added: DataFrame) -> bool:
        """Return whether every partition would gain at most the target number of rows per task."""
        partition_id = F.pmod(F.hash(*self.keys), F.lit(self._tasks))
        added_counts = self.slice_rows(added).groupBy(partition_id).count()
        return added_counts.filter(F.col("count") > _ROWS_PER_TASK).isEmpty()

    def sequence(self, df: DataFrame, lookup_df: DataFrame) -> DataFrame:
        """Add lead/lag columns and left-join ``lookup_df``. Both inputs should use this layout."""
        windowed_df = _with_lead_lag(df, self.keys, self._order, self._neighbours)
        return (
            _drop_overlap_rows(windowed_df)
            .join(lookup_df, self.keys, "left")
            .drop("_slice")
        )


def plan_partition_layout(
    df: DataFrame, key: str, order_by: Sequence[str], neighbours: NeighbourSpecs
) -> PartitionLayout | None:
    """Plan a layout for a materialized table, or return None if tied rows exceed the slice size."""
    slice_plan = plan_slices(
        df, [key], _position([key], order_by), _max_offset(neighbours)
    )
    if slice_plan.has_crowd:
        return None
    return PartitionLayout(
        slice_plan, order_by, neighbours, estimate_task_count(df, _ROWS_PER_TASK)
    )


def with_neighbours(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    neighbours: NeighbourSpecs,
    outline: DataFrame | None = None,
    distinct: bool = False,
    row_cost: int = 1,
) -> DataFrame:
    """Add the lead/lag columns specified by ``neighbours``.

    ``order_by`` sorts ascending with nulls last, and only identical rows should tie. Null keys form
    one group. With ``distinct``, rows are deduplicated first, within the same shuffle.

    Split points are planned from the keys and the first two sort columns. ``outline`` is a cheaper
    DataFrame to plan from, such as ``df`` before a lookup; each combination of those columns in it
    must occur in ``df``. A higher ``row_cost`` lowers the split threshold; see ``plan_slices``.
    """
    return sequence_rows(
        df, keys, order_by, neighbours, outline, distinct, row_cost
    ).rows


def sequence_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    neighbours: NeighbourSpecs,
    outline: DataFrame | None = None,
    distinct: bool = False,
    row_cost: int = 1,
    copies: str | None = None,
) -> SequencedRows:
    """Like ``with_neighbours``, but retain the partitioning for a subsequent join on the key.

    With ``distinct``, ``copies`` names a new column holding each row's count before deduplication.
    """
    position = _position(keys, order_by)
    max_offset = _max_offset(neighbours)
    slice_plan = plan_slices(
        df if outline is None else outline, keys, position, max_offset, row_cost
    )

    if copies:
        df = df.withColumn(copies, F.lit(1).cast("bigint"))

    def add_neighbours(input_df: DataFrame) -> DataFrame:
        if not slice_plan.cuts:
            return _with_neighbours_unsliced(
                input_df, keys, order_by, neighbours, distinct, copies
            )
        input_df = _explode_into_slices(input_df, slice_plan, order_by)
        input_df = _with_neighbours_unsliced(
            input_df, [*keys, "_slice"], order_by, neighbours, distinct, copies
        )
        return _drop_overlap_rows(input_df)

    if not slice_plan.has_crowd:
        return SequencedRows(add_neighbours(df), slice_plan)
    if distinct:
        return SequencedRows(add_neighbours(_deduplicate_rows(df, copies)), slice_plan)
    capped_df, excess_df = _split_excess_duplicates(df, neighbours, 2 * max_offset)
    return SequencedRows(
        add_neighbours(capped_df).drop("_slice").unionByName(excess_df), slice_plan
    )


def _position(keys: Sequence[str], order_by: Sequence[str]) -> Column:
    return sort_key([*keys, *order_by[:2]])


def _max_offset(neighbours: NeighbourSpecs) -> int:
    return max(abs(offset) for _, offset in neighbours.values())


def _explode_into_slices(
    df: DataFrame, slice_plan: SlicePlan, order_by: Sequence[str]
) -> DataFrame:
    # Each split has three boundaries: the overlap start, the split point and the overlap end.
    slice_ids = F.expr("sequence(int(_passed div 3), int((_passed + 2) div 3))")
    df = slice_plan.count_borders(df, _position(slice_plan.keys, order_by), "_passed")
    return df.withColumn("_slice", F.explode(slice_ids))


def _drop_overlap_rows(sliced_df: DataFrame) -> DataFrame:
    return sliced_df.filter("_slice = (_passed + 1) div 3").drop("_passed")


def _with_neighbours_unsliced(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    neighbours: NeighbourSpecs,
    distinct: bool,
    copies: str | None,
) -> DataFrame:
    """Add lead/lag columns within each group of ``keys``, assuming there are no hot keys."""
    df = df.repartition(*keys)
    return _with_lead_lag(
        _deduplicate_rows(df, copies) if distinct else df, keys, order_by, neighbours
    )


def _with_lead_lag(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    neighbours: NeighbourSpecs,
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*map(F.asc_nulls_last, order_by))
    return df.withColumns(
        {
            name: F.lead(value, offset).over(window)
            for name, (value, offset) in neighbours.items()
        }
    )


def _deduplicate_rows(df: DataFrame, copies: str | None) -> DataFrame:
    """Deduplicate rows, summing the ``copies`` column across duplicates if one is given."""
    if not copies:
        return df.distinct()
    return df.groupBy(*df.drop(copies).columns).agg(F.sum(copies).alias(copies))


def _split_excess_duplicates(
    df: DataFrame, neighbours: NeighbourSpecs, max_copies: int
) -> tuple[DataFrame, DataFrame]:
    """Return up to ``max_copies`` of each row, and the excess with their own values as lead/lag."""
    counts_df = df.groupBy(*df.columns).agg(F.count("*").alias("_copies"))
    capped_count = F.least("_copies", F.lit(max_copies))
    own_values = {
        name: F.col(value) if isinstance(value, str) else value
        for name, (value, _) in neighbours.items()
    }
    excess_df = repeat_rows(counts_df, F.col("_copies") - capped_count).withColumns(
        own_values
    )
    return repeat_rows(counts_df, capped_count).drop("_copies"), excess_df.drop(
        "_copies"
    )
