import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from nightledger.llm.exact.dedup import deduplicate, deduplicate_corpus
from nightledger.llm.exact.index import build_index, digest_texts, lookup_canonical_docs
from nightledger.llm.exact.perfect_hash import PerfectHash
from nightledger.llm.queries import exact_duplicates
from nightledger.llm.statements import EXACT_DUPLICATES_SQL
from tests.llm.samples import to_multiset, make_documents_df, run_reference_sql

RESULT_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


def brute_force_dedup(rows):
    ids_by_text = defaultdict(list)
    for doc_id, text, *_ in rows:
        ids_by_text[(text or "").encode().lower()].append(doc_id)
    ranked_groups = [
        sorted(ids, key=lambda x: (x is None, -(x or 0)))
        for ids in ids_by_text.values()
    ]
    return Counter(
        (member_id, ids[0], len(ids), rank == 0)
        for ids in ranked_groups
        for rank, member_id in enumerate(ids)
    )


@pytest.mark.parametrize("count", [0, 1, 2, 30_000])
def test_hash_is_minimal_perfect_and_compact(count):
    digests = np.zeros((count, 4), np.uint64)
    digests[:, 3] = np.arange(count)
    perfect_hash = PerfectHash.build(digests)
    assert sorted(perfect_hash.slots(digests)) == list(range(count))
    assert 8 * len(perfect_hash.bits) <= 4 * count + 32


def test_deduplicates_batch_against_stored_index(spark, tmp_path):
    history_df = make_documents_df(spark, [(i, f"Text {i % 500}") for i in range(1000)])
    build_index(history_df).write.parquet(f"{tmp_path}/index")
    index_df = spark.read.parquet(f"{tmp_path}/index")
    batch_rows = [
        (2000, "TEXT 7"),
        (2001, "text 7"),
        (2002, "new É"),
        (2003, "NEW É"),
        (2004, "new é"),
    ]
    assert sorted(
        to_multiset(
            deduplicate(make_documents_df(spark, batch_rows), history_df, index_df),
            *RESULT_COLUMNS,
        )
    ) == [
        (2000, 507, 2, False),
        (2001, 507, 2, False),
        (2002, 2003, 2, False),
        (2003, 2003, 2, True),
        (2004, 2004, 1, True),
    ]
    digests_df = digest_texts(history_df).select("digest").distinct()
    assert (
        lookup_canonical_docs(digests_df, index_df, expected=3_000_000).count() == 500
    )


def test_digest_collisions_do_not_drop_distinct_texts(spark):
    rng = random.Random(0)
    rows = [(i, "".join(rng.choices("aAb", k=rng.randrange(7)))) for i in range(400)]
    result_df = deduplicate_corpus(
        make_documents_df(spark, rows), lambda text: bytes([len(text)]) * 32
    )
    assert to_multiset(result_df, *RESULT_COLUMNS) == brute_force_dedup(rows)


def test_edge_case_rows(odd_docs, odd_rows):
    assert to_multiset(
        deduplicate_corpus(odd_docs), *RESULT_COLUMNS
    ) == brute_force_dedup(odd_rows)


def test_deduplicates_single_id_corpus_with_empty_history(spark):
    rows = [(None, "a"), (None, "A"), (None, "b")]
    assert to_multiset(
        deduplicate_corpus(make_documents_df(spark, rows)), *RESULT_COLUMNS
    ) == brute_force_dedup(rows)


def test_empty_input(no_docs):
    assert deduplicate_corpus(no_docs).collect() == []


def test_query_matches_reference_sql(spark, medium_bank):
    assert to_multiset(exact_duplicates(spark, medium_bank)) == run_reference_sql(
        EXACT_DUPLICATES_SQL, medium_bank
    )
