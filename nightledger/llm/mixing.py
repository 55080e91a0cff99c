"""Mix sources to target weights by sampling whole documents to fill each source's budget.

Documents are counted by exact length. A subset-sum over those counts determines how many documents
of each length meet the budget, and a seeded ordering selects which ones are sampled.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nightledger.llm.corpus import unpack_row, pack_row
from nightledger.llm.support.steps import stepwise
from nightledger.operators.rows import scalar
from nightledger.storage.scratch import materialize

# The final portion of each budget, filled by an exact knapsack instead of proportional sampling.
_KNAPSACK_BUDGET = 1 << 16
# Hash buckets per source and length, so that their documents can be ranked in separate tasks.
_CELLS = 1024


def word_count(text: str = "text") -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    words = F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))
    return F.coalesce(words, F.lit(0)).cast("long")


def assign_cyclic_weights(docs: DataFrame, cycle: tuple[float, ...]) -> DataFrame:
    """Assign each source a ``weight`` round-robin from ``cycle``, by code point with nulls last."""
    sources = docs.select("source").distinct().orderBy(F.asc_nulls_last("source"))
    indexed = sources.rdd.zipWithIndex().toDF(
        f"found {sources.schema.simpleString()}, place long"
    )
    weight = F.get(F.lit(list(cycle)), (F.col("place") % len(cycle)).cast("int"))
    return indexed.select("found.source", weight.alias("weight"))


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    size: Column | None = None,
    share: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
    keep: Sequence[str] = ("*",),
) -> DataFrame:
    """Compute how many copies of each document are needed to match the source weights.

    Returns the ``keep`` columns plus ``size``, ``source_size``, ``target``, ``copies`` and
    ``taken``. The budget is ``share`` of the total size, split by ``weights (source, weight)``.
    Each target is capped at ``max_repeats`` times the source size, and the excess is redistributed
    by weight. A source is repeated for as many full epochs as fit, and the rest of its target is
    sampled without replacement. ``size`` is a length in tokens and defaults to the word count.

    Null is treated as a regular source, and a source without a weight is not sampled. A document of
    size 0 or null is only included in full epochs. Duplicate rows and null ids count as separate
    documents. Result columns overwrite kept columns of the same name. Empty input gives empty
    output.
    """
    size = F.greatest((word_count() if size is None else size).cast("long"), F.lit(0))
    sample_hash = F.xxhash64(F.lit(seed), "doc_id", "text")
    sized_docs = docs.select(
        pack_row(keep),
        F.struct("source").alias("origin"),
        size.alias("size"),
        F.pmod(sample_hash, _CELLS).alias("cell"),
        sample_hash.alias("ticket"),
    )
    bucket_keys = ["origin", "size", "cell"]
    with stepwise(docs.sparkSession) as scope:
        bucket_counts = materialize(sized_docs.groupBy(*bucket_keys).count(), "cells")
        length_counts = bucket_counts.groupBy("origin", "size").agg(
            F.sum("count").alias("count")
        )
        quotas = _compute_length_quotas(
            length_counts,
            _compute_source_targets(bucket_counts, weights, share, max_repeats),
            seed,
        )
        bucket_window = Window.partitionBy("origin", "size").orderBy(
            F.xxhash64(F.lit(seed), *bucket_keys), "cell"
        )
        preceding_count = F.sum("count").over(bucket_window) - F.col("count")
        plan = bucket_counts.join(quotas, ["origin", "size"]).withColumn(
            "quota", F.col("quota") - preceding_count
        )
        plan = scope.outlive(plan.drop("count"), "mix")

    is_sampled = F.row_number().over(
        Window.partitionBy(*bucket_keys).orderBy("ticket")
    ) <= F.col("quota")
    mixed = sized_docs.join(plan, bucket_keys).withColumn(
        "copies", F.col("epochs") + is_sampled.cast("int")
    )
    result_columns = {
        name: F.col(name) for name in ("size", "source_size", "target", "copies")
    }
    return unpack_row(
        mixed, result_columns | {"taken": F.col("copies") * F.col("size")}
    )


def apply_mix(mixed: DataFrame) -> DataFrame:
    """Repeat each row of the ``mix_sources`` output ``copies`` times."""
    repeats = F.explode(F.array_repeat(F.lit(True), "copies"))
    return unpack_row(mixed.select(pack_row(), repeats), {})


def fit_budget(
    lengths: np.ndarray, counts: np.ndarray, budget: int, rng: np.random.Generator
) -> np.ndarray:
    """Return how many documents of each positive length to sample to fill ``budget``.

    Most of the budget is sampled proportionally, which preserves the length distribution and bounds
    the size of the knapsack problem regardless of the source size.
    """
    proportional_budget = max(budget - _KNAPSACK_BUDGET, 0)
    fraction = proportional_budget / max(int(lengths @ counts), 1)
    selected = np.zeros_like(counts)
    expected_size = 0.0
    selected_size = 0
    for i in np.argsort(-lengths):
        length = int(lengths[i])
        expected_size += fraction * length * counts[i]
        rounded_count = int((expected_size - selected_size) / length + rng.random())
        selected[i] = max(
            min(
                rounded_count,
                counts[i],
                (proportional_budget - selected_size) // length,
            ),
            0,
        )
        selected_size += length * int(selected[i])
    return selected + bounded_knapsack(
        lengths, counts - selected, budget - selected_size, rng
    )


def bounded_knapsack(
    lengths: np.ndarray, counts: np.ndarray, budget: int, rng: np.random.Generator
) -> np.ndarray:
    """Select at most ``counts`` items of each length so that the total is closest to ``budget``."""
    capacity = 2 * budget
    bundles = []
    for i, remaining in enumerate(np.minimum(counts, capacity // lengths).tolist()):
        # Binary splitting: bundles of 1, 2, 4, ... items can be combined into any count.
        size = 1
        while remaining:
            bundles.append((i, min(size, remaining)))
            remaining = remaining - min(size, remaining)
            size = 2 * size

    is_reachable = np.zeros(capacity + 1, bool)
    last_bundle = np.zeros(capacity + 1, np.int32)
    is_reachable[0] = True
    for bundle_idx in rng.permutation(len(bundles)):
        if is_reachable[budget]:
            break
        i, count = bundles[bundle_idx]
        step = lengths[i] * count
        sums = step + np.flatnonzero(is_reachable[:-step] & ~is_reachable[step:])
        is_reachable[sums], last_bundle[sums] = True, bundle_idx

    sums = np.flatnonzero(is_reachable)
    total = sums[np.argmin(np.abs(sums - budget))]
    selected = np.zeros_like(counts)
    while total:
        i, count = bundles[last_bundle[total]]
        selected[i] += count
        total -= lengths[i] * count
    return selected


def _compute_source_targets(
    bucket_counts: DataFrame, weights: DataFrame, share: float, max_repeats: int
) -> DataFrame:
    """Compute each source's target size by water-filling.

    The size per unit of weight is raised until the uncapped sources fill the remaining budget.
    """
    weights = weights.groupBy(F.struct("source").alias("origin")).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sizes = bucket_counts.groupBy("origin").agg(
        F.expr("sum(size * count)").alias("source_size")
    )
    weight = F.greatest("weight", F.lit(0.0))
    sources = materialize(sizes.join(weights, "origin", "left"), "sources")
    budget = share * (scalar(sources, F.sum("source_size")) or 0)
    limit = max_repeats * F.col("source_size")
    scale = 0.0
    while True:
        is_capped = scale * weight >= limit
        capped_size, uncapped_weight = sources.agg(
            F.sum(F.when(is_capped, limit)),
            F.sum(F.when(~is_capped, weight).cast("decimal(38,18)")),
        ).first()
        next_scale = (
            (budget - (capped_size or 0)) / float(uncapped_weight)
            if uncapped_weight
            else scale
        )
        if next_scale <= scale:
            return sources.select(
                "origin", "source_size", F.least(scale * weight, limit).alias("target")
            )
        scale = next_scale


def _compute_length_quotas(
    length_counts: DataFrame, targets: DataFrame, seed: int
) -> DataFrame:
    """Compute each source's full ``epochs`` and the additional ``quota`` of documents per length.

    A task holds one row per distinct length in a source: fewer than ``sqrt(2 * source_size) + 1``.
    """

    def compute_source_quotas(source: pa.Table) -> pa.Table:
        source = source.sort_by("size")
        sizes = source["size"].to_numpy()
        counts = source["count"].to_numpy()
        source_size = source["source_size"][0].as_py()
        target = source["target"][0].as_py()
        epochs, budget = divmod(round(target), max(source_size, 1))
        rng = np.random.default_rng(abs(source["seed"][0].as_py()))
        quotas = np.zeros_like(counts)
        is_nonempty = sizes > 0
        quotas[is_nonempty] = fit_budget(
            sizes[is_nonempty], counts[is_nonempty], budget, rng
        )
        result = source.drop_columns(["count", "seed"]).append_column(
            "quota", pa.array(quotas)
        )
        return result.append_column(
            "epochs", pa.array(np.full(len(sizes), epochs, np.int32))
        )

    joined = length_counts.join(targets, "origin").withColumn(
        "seed", F.xxhash64(F.lit(seed), "origin")
    )
    schema = (
        joined.drop("count", "seed")
        .schema.add("quota", "long")
        .add("epochs", "integer")
    )
    return joined.groupBy("origin").applyInArrow(compute_source_quotas, schema)
