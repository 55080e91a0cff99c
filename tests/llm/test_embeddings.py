from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from nightledger.llm.embeddings.dedup import cluster_embeddings
from nightledger.llm.embeddings.polytopes import CrossPolytopeLSH
from nightledger.llm.queries import near_duplicate_embeddings
from tests.llm.samples import (
    to_multiset,
    brute_force_components,
    with_conflicting_columns,
)

EMBEDDINGS_SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float64()), "label": pa.int32()}
)


def make_embeddings_df(spark, rows):
    records = [dict(zip(EMBEDDINGS_SCHEMA.names, row, strict=True)) for row in rows]
    return with_conflicting_columns(
        spark, pa.Table.from_pylist(records, EMBEDDINGS_SCHEMA)
    )


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def random_vectors_at_cosine(rng, unit_vectors, cosine):
    """Return a random unit vector with exactly the given cosine similarity to each input vector."""
    noise = rng.normal(size=unit_vectors.shape)
    noise -= (noise * unit_vectors).sum(axis=1, keepdims=True) * unit_vectors
    return cosine * unit_vectors + np.sqrt(1 - cosine**2) * l2_normalize(noise)


@pytest.mark.parametrize("dimensions", [3, 64, 100])
def test_lsh_has_high_recall_at_threshold(dimensions):
    rng = np.random.default_rng(0)
    unit_vectors = l2_normalize(rng.normal(size=(2000, dimensions)))
    buckets, neighbour_buckets = map(
        CrossPolytopeLSH().buckets,
        (unit_vectors, random_vectors_at_cosine(rng, unit_vectors, 0.93)),
    )
    assert (
        (buckets[:, :, :1] == neighbour_buckets)
        | (buckets == neighbour_buckets[:, :, :1])
    ).any(axis=(1, 2)).mean() > 0.99


def test_lsh_has_low_collision_rate_for_unrelated_vectors():
    buckets = CrossPolytopeLSH().buckets(
        np.random.default_rng(0).normal(size=(2000, 64))
    )
    _, bucket_sizes = np.unique(buckets, return_counts=True)
    assert (bucket_sizes * (bucket_sizes - 1)).sum() < 0.001 * 2000 * 1999


def test_clusters_and_link_counts_match_brute_force(spark):
    rng = np.random.default_rng(1)
    centres = l2_normalize(rng.normal(size=(150, 64)))
    cosine_by_centre = {0: 0.966, 1: 0.9912, 2: 0.999}
    dense_clusters = np.vstack(
        [
            random_vectors_at_cosine(rng, centres[[i] * 200], cosine)
            for i, cosine in cosine_by_centre.items()
        ]
    )
    vectors = np.vstack(
        [
            centres,
            dense_clusters,
            *(random_vectors_at_cosine(rng, centres, c) for c in (0.9299, 0.94, 1)),
        ]
    )
    vectors *= rng.choice([1, 0.01, 7], (len(vectors), 1))
    ids = rng.permutation(len(vectors)).tolist()
    labels = rng.random(len(vectors)) < 0.2
    adjacency = (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.93) & (
        labels[:, None] == labels
    )
    components = brute_force_components(ids, np.argwhere(adjacency).tolist())
    expected = Counter(
        zip(ids, (adjacency.sum(axis=1) - 1).tolist(), components, strict=True)
    )

    embeddings_df = make_embeddings_df(
        spark, zip(ids, vectors.tolist(), labels.astype(int).tolist(), strict=True)
    )
    result_df = cluster_embeddings(
        embeddings_df, 0.93, CrossPolytopeLSH(tables=20), tile_vectors=64
    )
    assert to_multiset(result_df, "vec_id", "n_links", "component_id") == expected


def test_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, np.nan],
        [np.inf, 1.0],
        [-np.inf, 1.0],
    ]
    rows = [
        (vec_id, vector, 1)
        for vec_id, vector in enumerate(invalid_vectors * 2, start=100)
    ]
    rows += [(20, [1.0, 2.0], None), (21, [1.0, 2.0], None), (22, [1.0, 2.0, 0.0], 1)]
    singletons = [(row[0], 0, row[0], True) for row in rows]
    rows += [(5, [1.0, 2.0], 1), (5, [1.0, 2.0], 1), (None, [1e300, 2e300], 1)]
    rows += [(-3, [1e-300, 2e-300], 1), (None, [-1.0, -2.0], 1)]
    clustered = [(5, 3, -3, False)] * 2 + [(None, 3, -3, False), (-3, 3, -3, True)]
    expected = Counter([*singletons, *clustered, (None, 0, None, True)])
    assert (
        to_multiset(cluster_embeddings(make_embeddings_df(spark, rows), 0.93))
        == expected
    )


def test_empty_input(spark):
    assert cluster_embeddings(make_embeddings_df(spark, []), 0.93).collect() == []


def test_query_keeps_unrelated_vectors(spark, small_bank):
    assert set(
        to_multiset(near_duplicate_embeddings(spark, small_bank), "n_links", "kept")
    ) == {(0, True)}
