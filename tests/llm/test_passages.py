import hashlib
import random
from collections import Counter
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from nightledger.llm.corpus import read_table
from nightledger.llm.passages.dedup import remove_repeated_passages
from nightledger.llm.passages.suffixes import longest_previous_factors
from nightledger.llm.queries import repeated_passages
from tests.llm.samples import (
    to_multiset,
    make_documents_df,
    apply_random_edits,
    random_text,
)


def brute_force_dedup(rows, length):
    """Yield each row's ID, byte count, removed byte count, removed spans and remaining bytes."""
    texts = [
        (np.inf if row[0] is None else row[0], (row[1] or "").encode()) for row in rows
    ]
    first_seen = {}
    for sort_key, text in sorted(texts, reverse=True):
        first_seen |= {
            text[i : i + length]: sort_key for i in range(len(text) - length + 1)
        }
    for row, (sort_key, text) in zip(rows, texts, strict=True):
        spans = []
        for i in range(len(text) - length + 1):
            if first_seen[text[i : i + length]] < sort_key:
                spans.append(
                    (spans.pop()[0] if spans and spans[-1][1] >= i else i, i + length)
                )
        offsets = [0, *(offset for span in spans for offset in span), len(text)]
        remaining = b"".join(
            text[start:end]
            for start, end in zip(offsets[::2], offsets[1::2], strict=True)
        )
        yield row[0], len(text), len(text) - len(remaining), tuple(spans), remaining


def collect_results(df):
    return Counter(
        (*row[:3], tuple(row.spans), bytes(row.remaining)) for row in df.collect()
    )


@given(st.text("ab", min_size=20, max_size=60), st.integers(1, 19))
def test_longest_previous_factors_match_brute_force(text, depth):
    data = np.frombuffer(text.encode(), np.uint8)
    starts = np.arange(len(text) - depth + 1)
    factors = longest_previous_factors(data, starts, starts, depth)
    windows = [text[start : start + depth] for start in starts]
    assert factors.tolist() == [
        max(
            (len(commonprefix([window, previous])) for previous in windows[:i]),
            default=0,
        )
        for i, window in enumerate(windows)
    ]


@pytest.mark.parametrize(
    ("length", "bytes_per_key"), [(50, 256 << 10), (50, 250), (7, 2000)]
)
def test_deduplication_matches_brute_force(spark, length, bytes_per_key):
    rng = random.Random(0)
    passages = [
        random_text(seed, 60, "bb")[:size] for seed, size in enumerate(range(40, 64))
    ]
    texts = [
        "|".join(
            rng.choice([random_text(seed, 9), rng.choice(passages), "ab" * 40])
            for _ in "123"
        )
        for seed in range(100, 400)
    ]
    texts += [apply_random_edits(rng, random_text(1, 6000), 40) for _ in range(4)] + [
        passages[-1]
    ] * 30
    texts += [
        "x" * 49,
        "x" * 49,
        "x" * 50,
        "x" * 5000,
        "y" * 30,
        "y" * 30,
        random_text(2, 30) * 2,
    ]
    rows = list(zip(rng.sample(range(len(texts)), len(texts)), texts, strict=True))
    result_df = remove_repeated_passages(
        make_documents_df(spark, rows), length, bytes_per_key
    )
    assert collect_results(result_df) == Counter(brute_force_dedup(rows, length))


def test_handles_edge_case_rows(odd_docs, odd_rows):
    assert collect_results(remove_repeated_passages(odd_docs)) == Counter(
        brute_force_dedup(odd_rows, 50)
    )


def test_handles_all_null_texts(spark):
    result_df = remove_repeated_passages(
        make_documents_df(spark, [(1, None), (2, None)])
    )
    assert collect_results(result_df) == Counter(
        [(1, 0, 0, (), b""), (2, 0, 0, (), b"")]
    )


def test_handles_empty_input(no_docs):
    assert remove_repeated_passages(no_docs).collect() == []


def test_query_reports_digests(spark, small_bank):
    rows = list(
        to_multiset(read_table(spark, small_bank, "documents"), "doc_id", "text")
    )
    assert to_multiset(repeated_passages(spark, small_bank)) == Counter(
        (*id_and_counts, len(spans), hashlib.sha256(remaining).hexdigest())
        for *id_and_counts, spans, remaining in brute_force_dedup(rows, 50)
    )
