"""Mitigate data skew by splitting the ordered rows of hot keys into evenly sized slices.

A window over ``PARTITION BY card`` sends all rows of a card to one task, which adaptive query
execution cannot split. Partitioning by card and slice spreads them out. As in a range partitioner,
split points are quantiles of a bounded sample, so they adapt to bursts and only hot keys are split.
Sampling only affects which task processes a row, never the result.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from nightledger.functions.values import null_as_false
from nightledger.session import get_parallelism

# Session config: keys with fewer rows than this are not split.
MIN_SLICE_ROWS_CONF = "spark.nightledger.minSliceRows"

_DEFAULT_MIN_SLICE_ROWS = 20_000
_SLICES_PER_PARTITION = 8
_SAMPLES_PER_SLICE = 50
# Caps the sample size and the number of boundaries, regardless of table size.
_MAX_SLICES = 20_000
_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}


@dataclass(frozen=True)
class SlicePlan:
    """The split points for a table's hot keys.

    ``cuts`` holds the splits in order, each as a list of JSON-encoded boundaries. ``has_crowd`` is
    true if more rows than fit in a slice share one sort position, and so cannot be split.
    """

    keys: Sequence[str]
    cuts: Sequence[Sequence[str]] = ()
    busy_hashes: frozenset[int] = frozenset()
    has_crowd: bool = False

    def is_busy(self) -> Column:
        hashes = ", ".join(f"{key_hash}L" for key_hash in sorted(self.busy_hashes))
        return F.expr(
            f"xxhash64({', '.join(self.keys)}) IN ({hashes})" if hashes else "false"
        )

    def count_borders(
        self, df: DataFrame, position: Column, output_col: str
    ) -> DataFrame:
        """Add ``output_col``: the number of boundaries at or before ``position``, 0 for non-hot keys.

        Uses a binary search with one projection per level to stay within Spark's generated code.
        """
        df = df.withColumns(
            {"_position": F.when(self.is_busy(), position), output_col: F.lit(0)}
        )
        position_type = df.schema["_position"].dataType
        boundaries = [boundary for split in self.cuts for boundary in split]
        for bit in reversed(range(len(boundaries).bit_length())):
            level_boundaries = _constant_array(
                boundaries[2**bit - 1 :: 2 ** (bit + 1)], position_type
            )
            is_at_or_after = null_as_false(
                F.get(level_boundaries, output_col) <= F.col("_position")
            )
            df = df.withColumn(
                output_col, 2 * F.col(output_col) + is_at_or_after.cast("int")
            )
        return df.drop("_position")

    def slices_of(self, key: str) -> Column:
        """Return the slice IDs of a string key. A slice's ID is the number of splits before it."""
        key_type = StructType().add(key, "string")
        split_keys = _constant_array([split[0] for split in self.cuts], key_type)[key]
        first_slice = F.size(
            F.filter(split_keys, lambda split_key: split_key < F.col(key))
        )
        last_slice = F.size(
            F.filter(split_keys, lambda split_key: split_key <= F.col(key))
        )
        return F.when(self.is_busy(), F.sequence(first_slice, last_slice)).otherwise(
            F.lit([0])
        )


def plan_slices(
    df: DataFrame,
    keys: Sequence[str],
    position: Column,
    overlap: int = 0,
    row_cost: int = 1,
) -> SlicePlan:
    """Detect the hot keys in ``df`` and choose their split points.

    ``position`` is a sort key struct that starts with the keys. Each split has one boundary, or
    three with an ``overlap``: the split point itself, and a position on either side of it that is
    at least ``overlap`` distinct rows away.

    ``df`` should be materialized, so that the count comes from file footers and sampling takes one
    scan. ``row_cost`` is the cost of processing one row relative to a transaction row.
    """
    total_rows = df.count()
    rows_per_slice = max(
        _target_slice_rows(df.sparkSession, total_rows, row_cost), 2 * overlap + 1
    )
    if total_rows <= rows_per_slice:
        return SlicePlan(keys)

    # The sample has at most a million positions, which a single task can sort in seconds.
    samples_per_slice = min(_SAMPLES_PER_SLICE, rows_per_slice)
    sample_df = (
        df.sample(fraction=samples_per_slice / rows_per_slice, seed=0)
        .groupBy(*keys, position.alias("position"))
        .count()
        .coalesce(1)
    )
    window = Window.partitionBy(*keys).orderBy("position")
    boundary_positions = [
        F.lead("position", offset).over(window)
        for offset in sorted({-overlap, 0, overlap})
    ]
    is_split_point = (
        F.row_number().over(window) % samples_per_slice == 0
    ) & boundary_positions[-1].isNotNull()
    boundaries = F.array(
        *(F.to_json(boundary, _JSON_OPTIONS) for boundary in boundary_positions)
    )
    candidates = (
        sample_df.select(
            "position",
            F.xxhash64(*keys).alias("key_hash"),
            F.when(is_split_point, boundaries).alias("borders"),
            (F.col("count") > samples_per_slice).alias("is_crowd"),
        )
        .filter("borders IS NOT NULL OR is_crowd")
        .orderBy("position")
        .drop("position")
        .collect()
    )
    splits = [row for row in candidates if row.borders]
    return SlicePlan(
        keys,
        cuts=[split.borders for split in splits],
        busy_hashes=frozenset(split.key_hash for split in splits),
        has_crowd=any(row.is_crowd for row in candidates),
    )


def _constant_array(items: Sequence[str], item_type: DataType) -> Column:
    """Build an array from one constant-folded JSON literal, far cheaper than a literal per item."""
    return F.from_json(
        F.lit(f"[{','.join(items)}]"), ArrayType(item_type), _JSON_OPTIONS
    )


def _target_slice_rows(spark: SparkSession, total_rows: int, row_cost: int) -> int:
    num_slices = min(_SLICES_PER_PARTITION * get_parallelism(spark), _MAX_SLICES)
    min_rows = int(spark.conf.get(MIN_SLICE_ROWS_CONF, str(_DEFAULT_MIN_SLICE_ROWS)))
    return max(min_rows // row_cost, total_rows // num_slices)
