"""Split a corpus into shards of roughly equal byte size using histogram sort.

Each pass counts the exact bytes below a set of probe keys and refines the probes only where a
splitter is still out of tolerance. The documents are then shuffled once. No task runs Python.
"""

import json
from bisect import bisect_right
from collections.abc import Sequence
from itertools import accumulate
from os.path import commonprefix
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nightledger.llm.corpus import unpack_row, pack_row
from nightledger.llm.support.steps import stepwise
from nightledger.session import get_parallelism
from nightledger.storage.scratch import materialize

RECORD_OVERHEAD = 8

# The sort key is a hash of the text followed by a hash of the id.
_TEXT_BYTES, _KEY_BYTES = 8, 16
# Sort by key range so a shard need not fit in one task. The cap bounds the number of probes.
_RANGES_PER_TASK, _MAX_RANGES = 4, 16_384


class _Bin(NamedTuple):
    """A histogram bin summarising the rows between two adjacent probe keys."""

    low: bytes
    high: bytes
    size: int
    rows: int
    largest: int


class _SplitTarget(NamedTuple):
    """The target number of bytes below a splitter and the allowed error in bytes."""

    below: float
    slack: float


class _Splitter(NamedTuple):
    key: bytes
    rows_below: int


def assign_shards(
    docs: DataFrame, shards: int, tolerance: float = 0.001, seed: int = 0
) -> DataFrame:
    """Add each document's ``size``, ``shard`` and ``slot`` (consecutive from 0 within the shard).

    The size is the text's UTF-8 byte length (0 for null) plus 8. Documents are placed in a seeded
    random order that keeps identical texts adjacent. Each shard boundary deviates from its ideal
    position by at most ``tolerance`` times the ideal shard size or, failing that, half the largest
    document. Identical texts are split across shards only when needed to meet this bound.

    Null ids are allowed. Rows with the same id and text get adjacent slots in one shard. Small
    inputs may leave shards empty. Other columns are preserved unless an output has the same name.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    text = F.coalesce("text", F.lit(""))
    hashes = [
        F.lpad(F.hex(F.xxhash64(F.lit(seed), col)), 16, "0") for col in (text, "doc_id")
    ]
    keyed = docs.select(
        pack_row(),
        F.unhex(F.concat(*hashes)).alias("key"),
        (F.octet_length(text).cast("long") + RECORD_OVERHEAD).alias("size"),
    )
    n_ranges = min(_RANGES_PER_TASK * get_parallelism(docs.sparkSession), _MAX_RANGES)
    with stepwise(docs.sparkSession):
        keys = materialize(keyed.drop("row"), "keys")
        bins = _count_bins(keys, F.lit(1))
        total_bytes = sum(bin_.size for bin_ in bins)
        targets = _even_split_targets(total_bytes, shards, tolerance)
        splitters = _find_splitters(
            keys, bins, [*targets, *_even_split_targets(total_bytes, n_ranges, 0.5)]
        )

    first = _Splitter(bytes(_KEY_BYTES), 0)
    shard_starts = [
        first,
        *sorted(splitters[target] for target in targets if target in splitters),
    ]
    range_starts = sorted({first, *splitters.values()})
    range_to_shard = [bisect_right(shard_starts, start) - 1 for start in range_starts]
    slot_offsets = [
        start.rows_below - shard_starts[shard].rows_below
        for start, shard in zip(range_starts, range_to_shard, strict=True)
    ]
    row_index = F.row_number().over(Window.partitionBy("range").orderBy("key")) - 1
    with_range = keyed.withColumn(
        "range", _floor_key_index([start.key for start in range_starts])
    )
    return unpack_row(
        with_range.withColumn("place", row_index),
        {
            "size": F.col("size"),
            "shard": _number_at(range_to_shard, "range").cast("int"),
            "slot": _number_at(slot_offsets, "range") + F.col("place"),
        },
    )


def write_shards(docs: DataFrame, output_dir: str, shards: int, seed: int = 0) -> None:
    """Write the result of ``assign_shards`` to a new Parquet directory, partitioned by shard."""
    sharded = assign_shards(docs, shards, seed=seed).sortWithinPartitions(
        "shard", "slot"
    )
    sharded.write.partitionBy("shard").parquet(output_dir)


def _even_split_targets(
    total: int, n_parts: int, tolerance: float
) -> list[_SplitTarget]:
    return [
        _SplitTarget(total * i / n_parts, tolerance * total / n_parts)
        for i in range(1, n_parts)
        if total
    ]


def _find_splitters(
    keys: DataFrame, bins: list[_Bin], targets: Sequence[_SplitTarget]
) -> dict[_SplitTarget, _Splitter]:
    """Map each target to the first probe that satisfies it, omitting splits after the last row."""
    splitters = {}
    max_row_size = max((bin_.largest for bin_ in bins), default=0)
    while targets:
        bytes_below = [0, *accumulate(bin_.size for bin_ in bins)]
        rows_below = [0, *accumulate(bin_.rows for bin_ in bins)]
        unresolved = {}
        for target in targets:
            i = bisect_right(bytes_below, target.below) - 1
            error, probe = min(
                (abs(bytes_below[edge] - target.below), edge) for edge in (i, i + 1)
            )
            prefix_len = _common_prefix_length(bins[i])
            slack = (
                target.slack
                if prefix_len < _TEXT_BYTES
                else max(target.slack, max_row_size / 2)
            )
            if error > slack and prefix_len < _KEY_BYTES:
                unresolved[target] = bins[i]
            elif probe < len(bins):
                splitters[target] = _Splitter(bins[probe].low, rows_below[probe])
        targets = list(unresolved)
        coarse_bins = set(unresolved.values())
        if coarse_bins:
            bins = sorted(
                [*(set(bins) - coarse_bins), *_refine_bins(keys, sorted(coarse_bins))]
            )
    return splitters


def _refine_bins(keys: DataFrame, bins: Sequence[_Bin]) -> list[_Bin]:
    """Split each bin into up to 256 sub-bins on the first byte where its keys differ."""
    lows = [bin_.low for bin_ in bins]
    highs = [bin_.high for bin_ in bins]
    binned = keys.withColumn("bin", _floor_key_index(lows)).filter(
        F.col("key").between(_key_at(lows, F.col("bin")), _key_at(highs, F.col("bin")))
    )
    return _count_bins(
        binned, _number_at([_common_prefix_length(bin_) + 1 for bin_ in bins], "bin")
    )


def _count_bins(keys: DataFrame, prefix_len: Column) -> list[_Bin]:
    histogram = keys.groupBy(F.col("key").substr(F.lit(1), prefix_len.cast("int"))).agg(
        F.min("key"), F.max("key"), F.sum("size"), F.count("*"), F.max("size")
    )
    return sorted(
        _Bin(bytes(low), bytes(high), *stats)
        for _, low, high, *stats in histogram.collect()
    )


def _common_prefix_length(bin_: _Bin) -> int:
    return len(commonprefix([bin_.low, bin_.high]))


def _floor_key_index(keys: Sequence[bytes]) -> Column:
    """Binary-search sorted ``keys`` for the index of the last one <= the row's key (0 if none)."""
    steps = [2**bit for bit in reversed(range(len(keys).bit_length()))]

    def advance(index: Column, step: Column) -> Column:
        can_advance = (index + step < len(keys)) & (
            _key_at(keys, index + step) <= F.col("key")
        )
        return F.when(can_advance, index + step).otherwise(index)

    return F.aggregate(F.lit(steps), F.lit(0), advance)


def _key_at(keys: Sequence[bytes], index: Column) -> Column:
    return F.lit(b"".join(keys)).substr(index * _KEY_BYTES + 1, F.lit(_KEY_BYTES))


def _number_at(numbers: Sequence[int], index_col: str) -> Column:
    return F.get(F.from_json(F.lit(json.dumps(numbers)), "array<long>"), index_col)
