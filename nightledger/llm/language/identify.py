"""Train a byte-level model per language and classify texts by minimum code length."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nightledger.llm.language.ppm import (
    MAX_ORDER,
    ContextTree,
    compute_code_lengths,
    count_ngrams,
)
from nightledger.llm.support.batches import map_batches, map_column

UNDETERMINED = "und"

_MAX_LANGUAGES = 1000
# Sampling cutoffs fall on stratum boundaries. Each stratum is about 6% larger than the previous.
_STRATA_PER_DOUBLING = 12


@dataclass(frozen=True)
class LanguageModel:
    order: int
    trees: dict[str, ContextTree]


def train_language_model(
    docs: DataFrame, order: int = 4, sample_bytes: int = 16 << 20, seed: int = 0
) -> LanguageModel:
    """Train a PPM model for each ``lang`` on a sample, using contexts of up to ``order`` bytes.

    ``sample_bytes`` limits the sample size, and therefore the size of the model sent to every task.
    The budget is split equally between languages and filled with whole documents in seeded random
    order, with at least one document per language. Rows without a label or text are ignored. If no
    rows remain, the model is empty.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"the order must be from 0 to {MAX_ORDER}")
    uniform_hash = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 11) + 1
    ) / 2**53
    labelled_docs = docs.filter(
        F.isnotnull("lang") & (F.octet_length("text") > 0)
    ).select(
        "lang",
        "text",
        F.floor(F.log2(uniform_hash) * _STRATA_PER_DOUBLING).alias("stratum"),
    )
    cutoffs = _compute_stratum_cutoffs(labelled_docs, sample_bytes)
    if not cutoffs:
        return LanguageModel(order, {})

    languages = sorted(cutoffs)
    lang_id_col = (F.array_position(F.lit(languages), F.col("lang")) - 1).cast("int")
    sample = labelled_docs.filter(
        F.col("stratum")
        <= F.get(F.lit([cutoffs[lang] for lang in languages]), lang_id_col)
    ).select(lang_id_col.alias("language"), F.make_valid_utf8("text").alias("text"))

    def count_batch_ngrams(batch: pa.RecordBatch) -> list:
        lang_ids = batch["language"].to_numpy()
        partial_counts = []
        for lang_id in np.unique(lang_ids):
            ngrams, counts = count_ngrams(
                batch["text"].filter(lang_ids == lang_id), order
            )
            partial_counts.append((np.full(len(ngrams), lang_id), ngrams, counts))
        return [np.concatenate(column) for column in zip(*partial_counts, strict=True)]

    batch_counts = map_batches(
        sample, count_batch_ngrams, "language int, gram long, count long"
    )
    totals = batch_counts.groupBy("language", "gram").sum("count").toArrow()
    lang_ids, ngrams, counts = (column.to_numpy() for column in totals.columns)
    trees = {
        lang: ContextTree(
            ngrams[lang_ids == lang_id], counts[lang_ids == lang_id], order
        )
        for lang_id, lang in enumerate(languages)
    }
    return LanguageModel(order, trees)


def identify_languages(
    docs: DataFrame, model: LanguageModel, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Classify each row's full text, returning the ``keep`` columns, ``lang_pred`` and ``score``.

    The score is the predicted language's posterior probability under a uniform prior. Ties are
    broken alphabetically. Texts that are null or contain no letters get ``und`` with a score of 0,
    as do all texts if the model is empty. Rows are classified independently using only their text,
    so ids may be null or duplicated. Empty input produces empty output. No shuffle is required.
    """
    labels = pa.array([*model.trees, UNDETERMINED])
    trees = list(model.trees.values())

    def predict_batch(texts: pa.Array) -> list:
        predictions = np.full(len(texts), len(trees))
        scores = np.zeros(len(texts))
        has_letter = pc.match_substring_regex(texts, r"\p{L}").fill_null(False)
        valid_rows = np.flatnonzero(has_letter)
        if trees and len(valid_rows):
            code_lengths = compute_code_lengths(
                texts.take(valid_rows), trees, model.order
            )
            predictions[valid_rows] = code_lengths.argmin(axis=1)
            scores[valid_rows] = 1 / np.exp2(
                code_lengths.min(axis=1, keepdims=True) - code_lengths
            ).sum(axis=1)
        return [labels.take(predictions), scores]

    return map_column(
        docs, "text", keep, predict_batch, "lang_pred string, score double"
    )


def _compute_stratum_cutoffs(
    labelled_docs: DataFrame, sample_bytes: int
) -> dict[str, int]:
    """Return the last stratum within each language's byte budget, or the first if none fits."""
    stratum_sizes = labelled_docs.groupBy("lang", "stratum").agg(
        F.sum(F.octet_length("text")).alias("bytes")
    )
    cumulative_bytes = F.sum("bytes").over(
        Window.partitionBy("lang").orderBy("stratum")
    )
    strata_by_lang = (
        stratum_sizes.withColumn("rung", F.struct("stratum", cumulative_bytes))
        .groupBy("lang")
        .agg(F.sort_array(F.collect_list("rung")))
        .take(_MAX_LANGUAGES + 1)
    )
    if len(strata_by_lang) > _MAX_LANGUAGES:
        raise ValueError(f"there are more than {_MAX_LANGUAGES} different labels")
    return {
        lang: max(
            (
                stratum
                for stratum, size in strata
                if size * len(strata_by_lang) <= sample_bytes
            ),
            default=strata[0].stratum,
        )
        for lang, strata in strata_by_lang
    }
