"""Count tokens without holding a whole document's token ids in memory.

Texts are split at boundaries no token can cross, so a long document needs no more memory than its
segments. Each distinct segment is encoded once, in evenly sized batches, keeping only its count.
"""

import os
from collections.abc import Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from nightledger.llm.support.arrays import (
    as_list,
    to_binary_array,
    segment_sums,
    text_buffer,
)
from nightledger.llm.support.batches import rebatch_by_bytes, map_column

_BYTES_PER_CALL = 128 << 10
_REMEMBERED_PARTS = 500_000
_LONGEST_REMEMBERED = 32

# Candidate sets of separator bytes to split before, from the finest split to no splitting.
_SEPARATOR_CHOICES = (b" \t\n\r", b" ", b"")
# Suffixes and prefixes that tokenizers are known to merge across whitespace.
_VALIDATION_WORDS = (
    "a",
    "The",
    "it's",
    "12",
    ".",
    ");",
    "é",
    "\u0301",
    "中",
    "▁",
    "<|endoftext|>",
)
_VALIDATION_SEPARATORS = (" ", "  ", "\n", "\n\n", "\r\n", "\t", " \n ", " \xa0")
# Second-to-last UTF-8 byte of all non-ASCII whitespace and of the space marker "▁".
_SPACE_LIKE = np.array([0x80, 0x81, 0x96, 0x9A, 0xC2], np.uint8)


def count_tokens(
    docs: DataFrame, tokenizer_path: str, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the ``keep`` columns plus ``n_bytes`` and ``n_tokens`` for each row's text.

    ``tokenizer_path`` is a ``tokenizers`` definition (.json) or a SentencePiece model (.model), and
    only needs to exist on the driver. No special tokens, truncation or padding are applied.

    Null text is treated as empty. Rows are counted independently, so ids may be null or duplicated,
    and empty input gives empty output. Other columns are ignored. No shuffle is required.
    """
    counter = TokenCounter(tokenizer_path)

    def count_bytes_and_tokens(texts: pa.Array) -> list:
        return [pc.binary_length(texts).fill_null(0), counter.count(texts)]

    return map_column(
        docs, "text", keep, count_bytes_and_tokens, "n_bytes long, n_tokens long"
    )


class TokenCounter:
    """Counts tokens by splitting each text into segments and summing their token counts.

    A segment starts at whitespace that follows a visible character. Safe separators depend on the
    tokenizer, so the finest split that preserves the token counts of validation texts is used.
    """

    def __init__(self, path: str):
        if Path(path).suffix == ".model":
            self._encoder = SentencePieceProcessor(model_file=path)
            self._implies_space = self._encoder.normalize("a") != "a"
        else:
            self._encoder = Tokenizer.from_file(path)
            self._encoder.no_truncation()
            self._encoder.no_padding()
            self._implies_space = False
        self._known: dict[str, int] = {}
        validation_texts = [
            f"{prefix}{first}{separator}{second}{separator}"
            for prefix in ("", " ")
            for first in _VALIDATION_WORDS
            for separator in _VALIDATION_SEPARATORS
            for second in _VALIDATION_WORDS
        ]
        expected_counts = self._lengths(validation_texts)
        self.separators = next(
            candidate
            for candidate in _SEPARATOR_CHOICES
            if self._count(pa.array(validation_texts), candidate).tolist()
            == expected_counts
        )

    def count(self, texts: pa.Array) -> np.ndarray:
        return self._count(texts, self.separators)

    def _count(self, texts: pa.Array, separators: bytes) -> np.ndarray:
        data, offsets = text_buffer(texts)
        if self._implies_space:
            # The encoder prepends a space per segment, so add one per text and strip one per segment.
            data = np.insert(data, offsets[:-1], ord(" "))
            offsets = offsets + np.arange(len(offsets))
        split_offsets = _find_safe_split_offsets(data, offsets, separators)
        segments = to_binary_array(data, split_offsets).dictionary_encode()
        distinct = segments.dictionary.cast(pa.large_string())
        if self._implies_space:
            distinct = pc.utf8_slice_codeunits(distinct, 1)
        lengths = [
            length
            for batch in rebatch_by_bytes(
                [pa.record_batch({"part": distinct})], _BYTES_PER_CALL
            )
            for length in self._recall(as_list(batch["part"]))
        ]
        tokens_per_segment = np.array(lengths, np.int64)[segments.indices.to_numpy()]
        return segment_sums(tokens_per_segment, np.searchsorted(split_offsets, offsets))

    def _recall(self, segments: list[str]) -> list[int]:
        if len(self._known) > _REMEMBERED_PARTS:
            self._known.clear()
        lengths = list(map(self._known.get, segments))
        misses = [i for i, length in enumerate(lengths) if length is None]
        for i, length in zip(
            misses, self._lengths([segments[i] for i in misses]), strict=True
        ):
            lengths[i] = length
            if len(segments[i]) <= _LONGEST_REMEMBERED:
                self._known[segments[i]] = length
        return lengths

    def _lengths(self, texts: list[str]) -> list[int]:
        if isinstance(self._encoder, SentencePieceProcessor):
            return (
                list(map(len, self._encoder.encode(texts, num_threads=1)))
                if texts
                else []
            )
        # Default to single-threaded encoding because Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return list(
            map(len, self._encoder.encode_batch_fast(texts, add_special_tokens=False))
        )


def _find_safe_split_offsets(
    data: np.ndarray, offsets: np.ndarray, separators: bytes
) -> np.ndarray:
    """Return the offsets of text boundaries and of separators that follow a visible character."""
    is_split = np.zeros(len(data) + 1, bool)
    is_split[offsets] = True
    positions = np.flatnonzero(np.isin(np.arange(256), list(separators))[data])
    positions = positions[~is_split[positions] & ~is_split[positions + 1]]
    last = data[positions - 1]
    second_last = data[positions - 2]
    is_visible = np.where(last < 0x80, last > 0x20, ~np.isin(second_last, _SPACE_LIKE))
    is_split[positions[is_visible & (last != 0x7F)]] = True
    return np.flatnonzero(is_split)
