import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from nightledger.llm.corpus import read_table
from nightledger.llm.language.identify import identify_languages, train_language_model
from nightledger.llm.language.ppm import ContextTree, compute_code_lengths, count_ngrams
from nightledger.llm.queries import document_languages
from tests.llm.samples import to_multiset, make_documents_df, random_text

LANGUAGES = ("aa", "bb", "cc")


def reference_code_length(training_texts, text, order):
    """Compute the code length in bits using textbook PPM with a context dict and byte exclusion."""

    def iter_byte_contexts(document):
        padded = b"\xff" * order + document.lower().encode()
        for i in range(order, len(padded)):
            yield padded[i], [padded[i - length : i] for length in range(order, -1, -1)]

    context_counts, bits = defaultdict(Counter), 0.0
    for byte, contexts in (
        pair for sample in training_texts for pair in iter_byte_contexts(sample)
    ):
        for context in contexts:
            context_counts[context][byte] += 1
    for byte, contexts in iter_byte_contexts(text):
        excluded = set()
        for counts in filter(None, map(context_counts.get, contexts)):
            total = len(counts) + sum(
                counts[symbol] for symbol in counts.keys() - excluded
            )
            bits += math.log2(total / (counts[byte] or len(counts)))
            if byte in counts:
                break
            excluded.update(counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (i, random_text(i, 50, LANGUAGES[i % 3]), LANGUAGES[i % 3])
        for i in range(100, 700)
    ]
    return make_documents_df(spark, rows)


@pytest.mark.parametrize("order", [0, 2, 4, 6])
def test_code_lengths_match_reference(order):
    training_texts = [random_text(seed, 80, "bb") for seed in range(10)]
    texts = [
        training_texts[0],
        "",
        random_text(11, 40, "bb").title(),
        random_text(12, 10, "cc"),
        "\x00z",
    ]
    tree = ContextTree(*count_ngrams(pa.array(training_texts), order), order)
    expected = [reference_code_length(training_texts, text, order) for text in texts]
    assert compute_code_lengths(pa.array(texts), [tree], order)[:, 0] == pytest.approx(
        expected
    )


def test_byte_probabilities_sum_to_one():
    tree = ContextTree(*count_ngrams(pa.array([random_text(0, 300)]), 3), 3)
    for context in (b"the", b"zzh", b"zzz"):
        ngrams = int.from_bytes(context) << 8 | np.arange(256)
        assert np.exp2(-tree.bits(ngrams)).sum() == pytest.approx(1)


def test_prediction_uses_full_text(spark, labelled):
    text = random_text(1, 20_000, "aa") + random_text(2, 400_000, "bb")
    predictions_df = identify_languages(
        make_documents_df(spark, [(1, text, "aa")]), train_language_model(labelled)
    )
    assert list(to_multiset(predictions_df)) == [(1, "bb", 1.0)]


def test_training_sample_respects_byte_limit(labelled):
    model = train_language_model(labelled, sample_bytes=60_000)
    assert all(12_000 < tree.bytes_seen <= 20_000 for tree in model.trees.values())


def test_handles_edge_case_rows(odd_docs, odd_rows):
    model = train_language_model(odd_docs)
    predictions = identify_languages(odd_docs, model, keep=odd_docs.columns).collect()
    assert Counter(row[:4] for row in predictions) == Counter(odd_rows)
    assert {
        (row.doc_id, row.score) for row in predictions if row.lang_pred == "und"
    } == {(doc_id, 0) for doc_id in (5, 6, 7, 8)}
    assert {row.lang_pred for row in predictions if row.doc_id in (1, 2, 3, 13)} == {
        "aa"
    }
    assert all(0 <= row.score <= 1 for row in predictions)


def test_handles_empty_input(odd_docs, no_docs, labelled):
    assert identify_languages(no_docs, train_language_model(labelled)).collect() == []
    untrained_predictions_df = identify_languages(
        odd_docs, train_language_model(no_docs)
    )
    assert set(to_multiset(untrained_predictions_df, "lang_pred", "score")) == {
        ("und", 0)
    }


def test_classifies_held_out_documents_without_label_leakage(
    spark, medium_bank, tmp_path
):
    predictions_df = document_languages(spark, medium_bank)
    evaluation_df = predictions_df.join(
        read_table(spark, medium_bank, "documents"), "doc_id"
    )
    match_counts = to_multiset(
        evaluation_df.filter("held_out"), F.expr("lang_pred = lang")
    )
    assert match_counts[(True,)] > 0.95 * match_counts.total()

    mislabelled_df = evaluation_df.withColumn(
        "lang", F.expr("if(held_out, 'xx', lang)")
    )
    mislabelled_df.select("doc_id", "text", "lang").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert to_multiset(document_languages(spark, str(tmp_path))) == to_multiset(
        predictions_df
    )
