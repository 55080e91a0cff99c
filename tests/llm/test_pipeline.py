import random
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor

from corpus_pipeline import STAGES, keep_known_languages, run
from nightledger.llm.corpus import DOCUMENT_COLUMNS
from nightledger.llm.queries import PIECE_MODEL, tokenizer_path
from tests.llm.samples import (
    to_multiset,
    make_documents_df,
    apply_random_edits,
    random_text,
)


def test_drops_duplicates_and_invalid_texts_and_keeps_clean_documents(spark, tmp_path):
    clean = {i: random_text(i, 150, ("aa", "bb")[i % 2]) for i in range(100, 160)}
    injected = {
        1: clean[100].upper(),
        2: clean[101],
        200: apply_random_edits(random.Random(3), clean[102], 2),
    }
    injected |= {201: "1234 !!", 202: None}
    rows = [
        (doc_id, text, ("aa", "bb")[doc_id % 2], "web")
        for doc_id, text in (clean | injected).items()
    ]
    make_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")

    tokenizer = SentencePieceProcessor(model_file=tokenizer_path(PIECE_MODEL))
    decoded = [
        (row.doc_id, tokenizer.decode(row.ids))
        for row in run(spark, str(tmp_path)).collect()
    ]
    assert sorted(decoded) == list(clean.items())


def test_source_mix_upsamples_and_downsamples(spark):
    rows = [(i, random_text(i, 10), "aa", "abc"[i % 3]) for i in range(240)]
    mixed_df = dict(STAGES)["source_mix"](spark, make_documents_df(spark, rows), "")
    assert to_multiset(mixed_df, "source") == {("a",): 150, ("b",): 60, ("c",): 30}


@pytest.mark.parametrize(
    ("name", "dropped"),
    [
        ("language_id", [5, 6, 7, 8]),
        ("exact_dedup", [1, 1, None, 5]),
        ("jaccard_join", [1, 2, 3, None, 11, 2**62]),
        ("sentencepiece", []),
    ],
)
def test_stage_drops_expected_edge_case_rows(spark, odd_docs, odd_rows, name, dropped):
    output_ids = Counter(
        row.doc_id for row in dict(STAGES)[name](spark, odd_docs, "").collect()
    )
    assert output_ids + Counter(dropped) == Counter(row[0] for row in odd_rows)


def test_source_mix_handles_edge_case_rows(spark, odd_docs, odd_rows):
    mixed_rows = to_multiset(
        dict(STAGES)["source_mix"](spark, odd_docs, ""), *DOCUMENT_COLUMNS[:4]
    )
    assert mixed_rows and mixed_rows <= Counter(odd_rows * 3)


def test_language_filter_only_drops_texts_without_letters_when_unlabelled(spark):
    docs_df = make_documents_df(spark, [(1, "words"), (2, "123"), (3, None)])
    assert list(to_multiset(keep_known_languages(spark, docs_df, ""), "doc_id")) == [
        (1,)
    ]


@pytest.mark.parametrize("name", dict(STAGES))
def test_stage_handles_empty_input(spark, no_docs, name):
    result_df = dict(STAGES)[name](spark, no_docs, "")
    assert result_df.collect() == []
    assert (
        name == STAGES[-1][0]
        or result_df.dtypes == no_docs.select(*DOCUMENT_COLUMNS).dtypes
    )
