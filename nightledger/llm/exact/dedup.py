"""Exact deduplication of documents by text, ignoring ASCII case."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightledger.llm.corpus import fetch_texts
from nightledger.llm.exact.index import (
    DigestFunction,
    build_index,
    digest_texts,
    lookup_canonical_docs,
    sha256,
)
from nightledger.llm.support.steps import stepwise
from nightledger.operators.lookups import lookup
from nightledger.storage.scratch import materialize


def deduplicate_corpus(
    docs: DataFrame, digest_fn: DigestFunction = sha256
) -> DataFrame:
    """Run ``deduplicate`` on a corpus with no existing index, keeping the largest id per text.

    The upper half of the id range always takes precedence, so it is used as the history.
    """
    min_id, max_id = docs.agg(F.min("doc_id"), F.max("doc_id")).first()
    history = docs.filter(F.col("doc_id") > ((min_id or 0) + (max_id or 0)) // 2)
    return deduplicate(docs, history, build_index(history, digest_fn), digest_fn)


def deduplicate(
    docs: DataFrame,
    history: DataFrame,
    index: DataFrame,
    digest_fn: DigestFunction = sha256,
) -> DataFrame:
    """Flag exact duplicates within ``docs`` and against an indexed ``history``.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``digest`` and ``locator`` per row.

    Texts found in ``index`` map to their canonical document in ``history``. The remaining rows are
    grouped by text, and the largest id is kept. Digest matches are verified against the text, so a
    hash collision never drops a row. ``group_size`` only counts rows of ``docs``.

    Null text is treated as empty, and null ids have the lowest priority. Only one of a set of
    identical rows is ``kept``. Other columns are ignored. The inputs may be empty or overlap.
    """
    with stepwise(docs.sparkSession) as scope:
        rows = digest_texts(docs, digest_fn).withColumn(
            "row_no", F.monotonically_increasing_id()
        )
        rows = materialize(rows, "digests")
        groups = rows.groupBy("digest").agg(F.max("locator").alias("largest"))
        groups = groups.join(
            lookup_canonical_docs(groups, index, rows.count()), "digest", "left"
        )
        groups = groups.select(
            "digest", "winner", F.coalesce("winner", "largest").alias("model")
        )
        rows = materialize(lookup(rows, groups, "digest"), "grouped")

        verified = rows.join(
            _find_hash_collisions(rows, docs, history), "locator", "left"
        ).withColumns(
            {
                "family": F.concat_ws(" ", F.base64("digest"), "variant"),
                "winner": F.when(F.isnull("variant"), F.col("winner")),
            }
        )
        priority = F.struct(
            F.col("winner").eqNullSafe(F.col("locator")), "locator", "row_no"
        )
        group_stats = verified.groupBy("family").agg(
            F.count("*").alias("group_size"), F.max(priority).alias("best")
        )
        canonical_locator = F.coalesce("winner", "best.locator")
        result = lookup(verified, group_stats, "family").select(
            "locator.doc_id",
            canonical_locator["doc_id"].alias("keep_id"),
            "group_size",
            (
                (canonical_locator == F.col("locator")) & F.expr("row_no = best.row_no")
            ).alias("kept"),
            "digest",
            "locator",
        )
        return scope.outlive(result, "duplicates")


def _find_hash_collisions(
    rows: DataFrame, docs: DataFrame, history: DataFrame
) -> DataFrame:
    """Find documents whose text differs from the reference document (``model``) for their digest.

    Returns each ``locator`` with its normalised text as ``variant``.
    """
    candidate_pairs = (
        rows.filter("locator != model").select("locator", "model").distinct()
    )
    locators = candidate_pairs.select(
        F.explode(F.array("locator", "model")).alias("locator")
    ).distinct()
    locators = materialize(locators, "wanted")
    texts = materialize(fetch_texts(docs, locators), "texts")
    history_locators = materialize(
        locators.join(texts, "locator", "left_anti"), "earlier"
    )
    reference_texts = texts.unionByName(fetch_texts(history, history_locators)).toDF(
        "model", "model_text"
    )
    text_pairs = candidate_pairs.join(texts, "locator").join(
        reference_texts, "model", "left"
    )
    is_equal = F.col("text").eqNullSafe(F.col("model_text")) | (
        _normalise_text("text") == _normalise_text("model_text")
    )
    collisions = text_pairs.filter(~is_equal).select(
        "locator", _normalise_text("text").alias("variant")
    )
    return materialize(collisions, "impostors")


def _normalise_text(column: str) -> Column:
    return F.translate(F.coalesce(column, F.lit("")), ascii_uppercase, ascii_lowercase)
