"""Encode documents to SentencePiece ids and decode them, matching the library's output exactly.

All three transformations are row-wise with no shuffle, so document ids may be null or duplicated,
and empty input gives empty output. Each returns the ``keep`` columns plus its results and ignores
other columns. The model file only needs to exist on the driver.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame

from nightledger.llm.pieces.model import PieceModel
from nightledger.llm.support.batches import map_column


def encode_pieces(
    docs: DataFrame, model_path: str, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Encode ``text`` to token ``ids`` without BOS or EOS. Null or empty text gives no tokens."""
    model = PieceModel(model_path)
    return map_column(
        docs, "text", keep, lambda texts: [model.encode(texts)], "ids array<int>"
    )


def decode_pieces(
    encoded: DataFrame, model_path: str, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Decode ``ids`` to ``text``, treating null lists as empty and invalid ids as unknown."""
    model = PieceModel(model_path)
    return map_column(
        encoded, "ids", keep, lambda ids: [model.decode(ids)], "text string"
    )


def encode_and_decode(
    docs: DataFrame, model_path: str, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Encode ``text`` to ``ids`` and decode them back to ``decoded`` in a single pass."""
    model = PieceModel(model_path)

    def round_trip(texts: pa.Array) -> list:
        ids = model.encode(texts)
        return [ids, model.decode(ids)]

    return map_column(docs, "text", keep, round_trip, "ids array<int>, decoded string")
