import hashlib
import json
import random
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from nightledger.llm.corpus import read_table
from nightledger.llm.pieces.encoding import (
    decode_pieces,
    encode_and_decode,
    encode_pieces,
)
from nightledger.llm.pieces.model import PieceModel
from nightledger.llm.queries import (
    PIECE_MODEL,
    WORD_TOKENIZER,
    document_token_counts,
    piece_round_trip,
    tokenizer_path,
)
from nightledger.llm.token_counts import TokenCounter, count_tokens
from tests.llm.samples import to_multiset

# Synthetic fragments that exercise edge cases in token merging, normalisation and splitting.
FRAGMENTS = [
    *"aesl0-=.*_/'éΣİ中😀▁\x00\x1c\x7f\x85\xa0\u0301\u2003\u3000\ufffd\t\r\n",
    *[" "] * 6,
    *("in", "The", "'s", "<s>", "<0x41>", "<|endoftext|>", "<|startoftext|>"),
]


def make_edge_case_texts(count):
    rng = random.Random(0)
    return [
        "".join(
            rng.choice(FRAGMENTS) * rng.choice([1, 1, 1, 1, 2, 3, 9, 70])
            for _ in range(rng.randrange(12))
        )
        for _ in range(count)
    ]


def reference_token_counts(name, texts):
    if name.endswith(".model"):
        return list(
            map(
                len,
                SentencePieceProcessor(model_file=tokenizer_path(name)).encode(texts),
            )
        )
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    return list(map(len, tokenizer.encode_batch_fast(texts, add_special_tokens=False)))


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=tokenizer_path(PIECE_MODEL))


@pytest.fixture(scope="module")
def model():
    return PieceModel(tokenizer_path(PIECE_MODEL))


def test_encoding_matches_sentencepiece(model, library):
    texts = make_edge_case_texts(10_000)
    assert model.encode(pa.array(texts)).to_pylist() == library.encode(texts)


@pytest.mark.parametrize(
    "alphabet", [" ", "a", "-", "ACGT", "abcdefghijklmnopqrstuvwxyz", "中文字"]
)
def test_encodes_very_long_words(model, library, alphabet):
    texts = ["".join(random.Random(0).choices(alphabet, k=300_000))]
    assert model.encode(pa.array(texts)).to_pylist() == library.encode(texts)


def test_encodes_batch_of_null_and_empty_texts(model):
    ids = model.encode(pa.array([None, ""]))
    assert (ids.to_pylist(), model.decode(ids).to_pylist()) == ([[], []], ["", ""])


def test_decoding_random_ids_matches_sentencepiece(model, library):
    rng = random.Random(0)
    id_pool = [
        0,
        1,
        2,
        *library.encode("  é 😀 \U0010fffd the"),
        *rng.sample(range(400), 12),
    ]
    sequences = [rng.choices(id_pool, k=rng.randrange(8)) for _ in range(5000)]
    decoded = model.decode(pa.array(sequences, pa.list_(pa.int32())))
    assert decoded.to_pylist() == [library.decode(ids) for ids in sequences]


def test_encodes_and_decodes_edge_case_rows(odd_docs, odd_rows, library):
    path = tokenizer_path(PIECE_MODEL)
    encoded_df = encode_pieces(odd_docs, path, keep=odd_docs.columns)
    results = decode_pieces(encoded_df, path, keep=encoded_df.columns).collect()
    reference_encodings = [(row[0], library.encode(row[1] or "")) for row in odd_rows]
    expected = Counter(
        (doc_id, tuple(ids), library.decode(ids), "extra")
        for doc_id, ids in reference_encodings
    )
    assert (
        Counter((row.doc_id, tuple(row.ids), row.text, row["a.b"]) for row in results)
        == expected
    )


def test_decodes_null_and_invalid_ids(spark, library):
    rows = [(1, None), (2, [None, -5, 10**6])]
    encoded_df = spark.createDataFrame(rows, "doc_id long, ids array<int>")
    decoded_df = decode_pieces(encoded_df, tokenizer_path(PIECE_MODEL))
    assert sorted(to_multiset(decoded_df)) == [(1, ""), (2, library.decode([0, 0, 0]))]


def test_round_trip_query_reports_digests(spark, small_bank, library):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    texts = to_multiset(read_table(spark, small_bank, "documents"), "doc_id", "text")
    encoded = {doc_id: library.encode(text) for doc_id, text in texts}
    assert to_multiset(piece_round_trip(spark, small_bank)) == Counter(
        (
            doc_id,
            len(ids),
            sha256_hex(",".join(map(str, ids))),
            sha256_hex(library.decode(ids)),
        )
        for doc_id, ids in encoded.items()
    )


@pytest.mark.parametrize("name", [WORD_TOKENIZER, "byte_bpe_50k.json", PIECE_MODEL])
def test_splitting_preserves_token_counts(name):
    counter = TokenCounter(tokenizer_path(name))
    texts = make_edge_case_texts(5000)
    assert counter.separators
    assert counter.count(pa.array(texts)).tolist() == reference_token_counts(
        name, texts
    )
    assert counter.count(pa.array([None, ""])).tolist() == [0, 0]


def test_splitting_is_disabled_for_tokenizer_without_safe_boundaries(tmp_path):
    tokenizer_config = json.loads(Path(tokenizer_path(WORD_TOKENIZER)).read_bytes())
    tokenizer_config["normalizer"] = {"type": "Prepend", "prepend": "!"}
    (tmp_path / "prefixing.json").write_text(json.dumps(tokenizer_config))
    assert TokenCounter(str(tmp_path / "prefixing.json")).separators == b""


@pytest.mark.parametrize("name", [WORD_TOKENIZER, PIECE_MODEL])
def test_counts_tokens_in_edge_case_rows(odd_docs, odd_rows, name):
    doc_ids = [row[0] for row in odd_rows]
    texts = [row[1] or "" for row in odd_rows]
    sizes = [len(text.encode()) for text in texts]
    expected = Counter(
        zip(doc_ids, sizes, reference_token_counts(name, texts), strict=True)
    )
    assert to_multiset(count_tokens(odd_docs, tokenizer_path(name))) == expected


def test_token_count_query_flags_long_documents(spark, small_bank):
    results = document_token_counts(spark, small_bank).collect()
    assert {(row.over_limit, row.n_tokens > 2048) for row in results} == {
        (True,) * 2,
        (False,) * 2,
    }


def test_handles_empty_input(no_docs):
    assert count_tokens(no_docs, tokenizer_path(WORD_TOKENIZER)).collect() == []
    assert encode_and_decode(no_docs, tokenizer_path(PIECE_MODEL)).collect() == []
