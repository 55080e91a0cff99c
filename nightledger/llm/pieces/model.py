"""A SentencePiece tokeniser that operates on whole Arrow columns."""

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from nightledger.llm.pieces.merges import PairTable, merge_words
from nightledger.llm.support.arrays import (
    to_binary_array,
    to_list_array,
    list_offsets,
    lengths_to_offsets,
    concat_ranges,
    text_buffer,
)

_SPACE_MARK = "▁"
_UNDECODED_BYTE = re.compile("[\udc80-\udcff]")
# Texts that encode differently under unsupported model types or normalisation rules.
_VALIDATION_TEXTS = (
    "Internationalisation, unquestionably!",
    " ﬁ ①Ａ é\t\n\U0010fffd  ",
)


class PieceModel:
    """A BPE model with byte fallback, whose only normalisation is adding a leading space.

    The model file is loaded with the SentencePiece library, and encoding is validated against the
    library on a few sample texts. Any other kind of model raises a ``ValueError``.
    """

    def __init__(self, path: str):
        processor = SentencePieceProcessor(model_file=path)
        all_ids = range(processor.get_piece_size())
        special_token_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
        )
        vocab = {
            processor.id_to_piece(i).replace(_SPACE_MARK, " "): i
            for i in all_ids
            if not any(is_special(i) for is_special in special_token_checks)
        }
        self._size = len(all_ids)
        self._unknown = processor.unk_id()
        self._is_control = np.array([processor.is_control(i) for i in all_ids])
        self._byte_ids = np.array(
            [processor.piece_to_id(f"<0x{i:02X}>") for i in range(256)]
        )
        self._pairs = PairTable(
            vocab, {piece: processor.get_score(i) for piece, i in vocab.items()}
        )
        self._longest_blank = max(
            (len(piece) for piece in vocab if not piece.strip(" ")), default=1
        )

        # Out-of-vocabulary characters map to a sentinel symbol greater than every id.
        self._symbols = np.full(0x110000, self._size, np.min_scalar_type(self._size))
        char_ids = {ord(piece): i for piece, i in vocab.items() if len(piece) == 1}
        self._symbols[list(char_ids)] = list(char_ids.values())

        # Surface forms of all ids, followed by their start-of-text forms without the leading space.
        special_forms = {
            i: bytes([value]) for value, i in enumerate(self._byte_ids.tolist())
        }
        special_forms[self._unknown] = processor.decode([self._unknown]).encode()
        regular_forms = special_forms | {
            i: piece.encode() for piece, i in vocab.items()
        }
        initial_forms = special_forms | {
            i: piece.removeprefix(" ").encode() for piece, i in vocab.items()
        }
        surfaces = [
            table.get(i, b"")
            for table in (regular_forms, initial_forms)
            for i in all_ids
        ]
        self._surfaces = pa.array(surfaces, pa.large_binary())

        space_runs = [" " * length for length in range(5 * self._longest_blank)]
        samples = [
            *_VALIDATION_TEXTS,
            *space_runs,
            *(f"{spaces}a" for spaces in space_runs),
        ]
        spans_words = any(" " in piece.lstrip(" ") for piece in vocab)
        if spans_words or self.encode(
            pa.array(samples)
        ).to_pylist() != processor.encode(samples):
            raise ValueError(
                f"{path} is not a plain byte-pair model with byte fallback"
            )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text to token ids, running BPE once per distinct word in the column."""
        data, offsets = text_buffer(pc.replace_substring(texts, _SPACE_MARK, " "))
        has_text = np.diff(offsets) > 0
        data = np.insert(data, offsets[:-1][has_text], ord(" "))
        offsets = offsets + lengths_to_offsets(has_text)

        is_space = data == ord(" ")
        is_boundary = np.append(is_space & ~np.roll(is_space, 1), True)
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = to_binary_array(data, word_offsets).dictionary_encode()
        encoded = self._encode_words(words.dictionary.cast(pa.large_string())).take(
            words.indices
        )
        return to_list_array(
            encoded.values,
            encoded.offsets.to_numpy()[np.searchsorted(word_offsets, offsets)],
        )

    def decode(self, encoded: pa.ListArray) -> pa.Array:
        """Decode each list of ids to text, replacing each invalid UTF-8 byte with U+FFFD."""
        ids = encoded.flatten().fill_null(-1).to_numpy()
        offsets = list_offsets(encoded)
        ids = np.where((ids >= 0) & (ids < self._size), ids, self._unknown).astype(
            np.int32
        )
        is_control = self._is_control[ids]
        content_idx = np.flatnonzero(~is_control)
        text_starts = np.searchsorted(content_idx, offsets)
        ids[content_idx[text_starts[text_starts < len(content_idx)]]] += self._size

        data, piece_offsets = text_buffer(self._surfaces.take(ids))
        splits = np.union1d(offsets, np.flatnonzero(is_control))
        data, segment_offsets = text_buffer(
            _decode_utf8(to_binary_array(data, piece_offsets[splits]))
        )
        texts = to_binary_array(data, segment_offsets[np.searchsorted(splits, offsets)])
        return texts.view(pa.large_string())

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        data, byte_offsets = text_buffer(words)
        code_points = np.frombuffer(
            data.tobytes().decode().encode("utf-32-le"), np.uint32
        )
        lengths = pc.utf8_length(words).to_numpy()
        offsets = lengths_to_offsets(lengths)
        is_word_end = np.zeros(len(code_points), bool)
        is_word_end[offsets[1:] - 1] = True

        # Spaces merge one at a time into the longest all-space piece, so split long runs up front.
        leading_spaces = lengths - pc.utf8_length(pc.ascii_ltrim(words, " ")).to_numpy()
        block_counts = np.maximum(leading_spaces // self._longest_blank - 2, 0)
        block_ends = np.repeat(
            offsets[:-1], block_counts
        ) + self._longest_blank * concat_ranges(1, block_counts)
        is_word_end[block_ends - 1] = True

        pieces = merge_words(
            self._symbols[code_points].astype(np.int32), is_word_end, self._pairs
        )
        is_char_start = data & 0xC0 != 0x80
        ids_per_byte = pieces[np.cumsum(is_char_start) - 1]
        is_byte_fallback = ids_per_byte == self._size
        is_token = is_byte_fallback | (is_char_start & (ids_per_byte >= 0))
        ids_per_byte[is_byte_fallback] = self._byte_ids[data[is_byte_fallback]]
        return to_list_array(
            ids_per_byte[is_token], lengths_to_offsets(is_token)[byte_offsets]
        )


def _decode_utf8(segments: pa.Array) -> pa.Array:
    try:
        return segments.cast(pa.large_string())
    except pa.ArrowInvalid:
        escaped = (
            segment.decode(errors="surrogateescape") for segment in segments.to_pylist()
        )
        return pa.array([_UNDECODED_BYTE.sub("\ufffd", text) for text in escaped])
