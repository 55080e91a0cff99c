"""Word shingle sets for a batch of texts, stored as sorted runs of integers in one flat array.

Texts are ASCII-lowercased and split on ASCII whitespace. A text with fewer than ``width`` words
produces a single shingle of all its words, and a text with no words produces none.
"""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from nightledger.llm.support.arrays import (
    as_list,
    list_offsets,
    lengths_to_offsets,
    concat_ranges,
    run_starts,
    splitmix64,
    segment_sums,
)


def hashed_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return 64-bit shingle hashes, which are stable across batches, and per-text offsets."""
    token_ids, vocabulary, starts, offsets = _shingle_windows(texts, width)
    token_bytes = [*as_list(vocabulary.cast(pa.large_binary())), b""]
    token_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, token_bytes), np.uint64)[
        token_ids
    ]
    shingles = np.zeros(len(starts), np.uint64)
    for position in range(width):
        shingles = splitmix64(shingles + token_hashes[starts + position])
    return _deduplicate_shingles(shingles, offsets)


def exact_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return collision-free shingle ids, numbered from 0 in each batch, and per-text offsets."""
    token_ids, vocabulary, starts, offsets = _shingle_windows(texts, width)
    shingles = np.zeros(len(starts), np.int64)
    for position in range(width):
        shingles, _ = pd.factorize(
            shingles * (len(vocabulary) + 1) + token_ids[starts + position]
        )
    return _deduplicate_shingles(shingles, offsets)


def _shingle_windows(
    texts: pa.Array, width: int
) -> tuple[np.ndarray, pa.Array, np.ndarray, np.ndarray]:
    """Return the token ids, vocabulary, shingle start positions and per-text shingle offsets."""
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    encoded = tokens.flatten().dictionary_encode()
    token_ids = encoded.indices.to_numpy()
    is_nonempty = (pc.binary_length(encoded.dictionary).to_numpy() > 0)[token_ids]
    token_counts = segment_sums(is_nonempty, list_offsets(tokens))
    padding = np.where(token_counts > 0, np.maximum(width - token_counts, 0), 0)
    token_ids = np.insert(
        token_ids[is_nonempty],
        np.repeat(np.cumsum(token_counts), padding),
        len(encoded.dictionary),
    )
    shingle_counts = np.maximum(token_counts + padding - width + 1, 0)
    starts = concat_ranges(
        lengths_to_offsets(token_counts + padding)[:-1], shingle_counts
    )
    return token_ids, encoded.dictionary, starts, lengths_to_offsets(shingle_counts)


def _deduplicate_shingles(
    shingles: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    for text_shingles in np.split(shingles, offsets[1:-1]):
        text_shingles.sort()
    is_first = np.append(run_starts(shingles), True)
    is_first[offsets] = True
    return shingles[is_first[:-1]], lengths_to_offsets(is_first)[offsets]
