import random
import re
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from nightledger.llm.corpus import read_table
from nightledger.llm.mixing import (
    apply_mix,
    fit_budget,
    mix_sources,
    assign_cyclic_weights,
)
from nightledger.llm.queries import source_mix
from tests.llm.samples import make_documents_df


def expected_targets(sizes):
    """Split the total size by cyclic weights 5, 2, 1, redistributing any excess over 3x a source's size."""
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sources)}
    capped = {}
    while True:
        size_per_weight = (sum(sizes.values()) - sum(capped.values())) / sum(
            weights.values()
        )
        over_cap = [
            source
            for source, weight in weights.items()
            if weight * size_per_weight > 3 * sizes[source]
        ]
        if not over_cap:
            return capped | {
                source: weight * size_per_weight for source, weight in weights.items()
            }
        for source in over_cap:
            capped[source] = 3 * sizes[source]
            del weights[source]


def totals(rows, column):
    sums = Counter()
    for row in rows:
        sums[row.source] += row[column]
    return sums


def test_small_budget_fit_matches_closest_subset_sum():
    rng = np.random.default_rng(0)
    for _ in range(200):
        lengths, counts = rng.choice(np.arange(1, 60), 4, False), rng.integers(1, 6, 4)
        budget = int(rng.integers(lengths @ counts))
        selected_counts = fit_budget(lengths, counts, budget, rng)
        subset_sums = (
            np.array(list(product(*(range(count + 1) for count in counts)))) @ lengths
        )
        assert ((selected_counts >= 0) & (selected_counts <= counts)).all()
        assert (
            abs(lengths @ selected_counts - budget)
            == np.abs(subset_sums - budget).min()
        )


def test_large_budget_fit_is_exact_and_preserves_length_distribution():
    lengths = np.arange(1, 20_000)
    counts = 10**9 // lengths
    budget = int(lengths @ counts) * 3 // 10 + 1
    selected_counts = fit_budget(lengths, counts, budget, np.random.default_rng(0))
    assert lengths @ selected_counts == budget
    assert np.allclose(selected_counts / counts, 0.3, atol=0.001)


def test_skewed_source_with_duplicates_meets_target_regardless_of_partitioning(spark):
    rng = random.Random(0)
    rows = [
        (i, "w " * rng.randint(1, 90), None, rng.choice("bcde")) for i in range(900)
    ]
    rows += [(i, "the same text", None, "c") for i in range(900, 3000)]
    rows += [(3000, "a tiny source", None, "a"), (3001, "no source", None, None)]

    def run_mix(num_partitions, seed):
        docs_df = make_documents_df(spark, rows, num_partitions)
        return mix_sources(
            docs_df, assign_cyclic_weights(docs_df, (5, 2, 1)), seed=seed
        ).collect()

    results = run_mix(2, seed=0)
    targets = expected_targets(totals(results, "size"))
    assert {row.source: row.target for row in results} == pytest.approx(targets)
    assert totals(results, "taken") == {
        source: round(target) for source, target in targets.items()
    }
    assert targets["a"] == 9 and max(row.copies for row in results) == 3
    assert set(results) == set(run_mix(7, seed=0)) != set(run_mix(2, seed=1))


def test_handles_edge_case_rows(odd_docs, odd_rows):
    mixed_df = mix_sources(odd_docs, assign_cyclic_weights(odd_docs, (5, 2, 1)))
    results = mixed_df.drop("text").collect()
    expected_sizes = Counter(
        (row[0], len((row[1] or "").encode().split())) for row in odd_rows
    )
    assert Counter((row.doc_id, row.size) for row in results) == expected_sizes
    targets = expected_targets(totals(results, "size"))
    assert {row.source: row.target for row in results} == pytest.approx(targets)
    assert all(row.taken == row.copies * row.size <= 3 * row.size for row in results)
    assert {(row["row"], row["a.b"]) for row in results} == {("extra", "extra")}
    assert apply_mix(mixed_df).count() == sum(row.copies for row in results)


def test_accepts_custom_sizes_and_weights(spark):
    docs_df = make_documents_df(
        spark, [(i, None, None, "abc"[i % 3], 10) for i in range(60)]
    )
    weights_df = spark.createDataFrame(
        [("a", 2.0), ("b", 1.0)], "source string, weight double"
    )
    results = mix_sources(
        docs_df, weights_df, size=F.col("n_chars"), share=0.5
    ).collect()
    assert totals(results, "taken") == {"a": 200, "b": 100, "c": 0}


def test_handles_empty_input(no_docs):
    assert mix_sources(no_docs, assign_cyclic_weights(no_docs, (1,))).collect() == []


def test_query_meets_targets_without_shuffling_text(spark, small_bank):
    mixed_df = source_mix(spark, small_bank)
    plan = mixed_df._jdf.queryExecution().optimizedPlan().toString()
    assert "text#" not in plan.partition("Join")[0] and not re.search(
        r"struct\([^)]*text#", plan
    )

    results = mixed_df.join(
        read_table(spark, small_bank, "documents"), "doc_id"
    ).collect()
    sampled_sizes = totals(results, "taken")
    max_doc_size = max(row.size for row in results)
    targets = expected_targets(totals(results, "size"))
    assert {row.source: row.target for row in results} == pytest.approx(targets)
    assert sampled_sizes == pytest.approx(targets, abs=max_doc_size / 2)
