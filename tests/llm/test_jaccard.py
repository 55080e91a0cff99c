import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from nightledger.llm.jaccard.join import cluster_by_jaccard
from nightledger.llm.jaccard.segments import allocate_probes
from nightledger.llm.queries import near_duplicate_documents
from nightledger.llm.statements import NEAR_DUPLICATE_DOCUMENTS_SQL
from tests.llm.samples import (
    to_multiset,
    make_documents_df,
    apply_random_edits,
    random_text,
    brute_force_components,
    run_reference_sql,
)

RESULT_COLUMNS = ("doc_id", "n_shingles", "component_id")


def shingle_set(text, width):
    words = (text or "").encode().lower().split()
    return set(
        zip(*(words[offset:] for offset in range(min(width, len(words)))), strict=False)
    )


def brute_force_clusters(rows, width, threshold):
    ids = [row[0] for row in rows]
    shingle_sets = [shingle_set(row[1], width) for row in rows]
    min_similarity = Fraction(str(threshold))
    edges = []
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        overlap = len(left & right)
        if (
            overlap
            and Fraction(overlap, len(left) + len(right) - overlap) >= min_similarity
        ):
            edges.append((i, j))
    return Counter(
        zip(
            ids, map(len, shingle_sets), brute_force_components(ids, edges), strict=True
        )
    )


def make_borderline_texts(width, threshold):
    """Generate pairs of varying length around the threshold, an edit chain, and loose and tight clusters."""
    rng, texts = random.Random(width), []
    for size in range(1, 260):
        words = [f"{size}w{i}" for i in range(size + width - 1)]
        prefix_size = -int(-size * Fraction(str(threshold)) // 1) - (size % 3 == 0)
        texts += [" ".join(words), " ".join(words[: prefix_size + width - 1])]
    edit_rate = (1 - threshold) / width
    for seed in range(150):
        text = random_text(seed, size := rng.randint(3, 300))
        texts += [
            text,
            apply_random_edits(
                rng, text, round(size * edit_rate * rng.uniform(0.5, 1.2))
            ),
        ]
    texts.append(random_text(1000, 200))
    for _ in range(60):
        texts.append(apply_random_edits(rng, texts[-1], round(120 * edit_rate)))
    texts += [
        apply_random_edits(rng, random_text(1001, 200), round(130 * edit_rate))
        for _ in range(120)
    ]
    texts += [apply_random_edits(rng, random_text(1002, 200), 1) for _ in range(120)]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(("width", "threshold"), [(3, 0.9), (5, 0.8), (1, 0.5)])
def test_clusters_match_brute_force(spark, width, threshold):
    rows = list(enumerate(make_borderline_texts(width, threshold)))
    result_df = cluster_by_jaccard(
        make_documents_df(spark, rows), width, threshold, tile_shingles=6000
    )
    assert to_multiset(result_df, *RESULT_COLUMNS) == brute_force_clusters(
        rows, width, threshold
    )
    assert result_df.filter("kept != (doc_id = component_id)").isEmpty()


def test_probe_allocation_avoids_long_posting_lists():
    set_ids = np.array([1, 1, 1, 1, 2, 2])
    probe_budgets = np.array([4, 4, 4, 4, 1, 1])
    first_probe_costs = np.array([900, 0, 1, 2, 5, 3])
    second_probe_costs = np.array([0, 1, 50, 60, 9, 9])
    assert allocate_probes(
        set_ids, probe_budgets, first_probe_costs, second_probe_costs
    ).tolist() == [0, 2, 1, 1, 0, 1]


def test_edge_case_rows(odd_docs, odd_rows):
    assert to_multiset(
        cluster_by_jaccard(odd_docs, 3, 0.9), *RESULT_COLUMNS
    ) == brute_force_clusters(odd_rows, 3, 0.9)


def test_null_and_blank_texts_are_not_clustered(spark):
    result_df = cluster_by_jaccard(
        make_documents_df(spark, [(1, None), (2, None), (3, " "), (4, " ")])
    )
    assert sorted(to_multiset(result_df, *RESULT_COLUMNS, "kept")) == [
        (i, 0, i, True) for i in range(1, 5)
    ]


def test_empty_input(no_docs):
    assert cluster_by_jaccard(no_docs).collect() == []


def test_query_matches_reference_sql(spark, small_bank):
    expected = run_reference_sql(NEAR_DUPLICATE_DOCUMENTS_SQL, small_bank)
    assert to_multiset(near_duplicate_documents(spark, small_bank)) == expected
