"""Helpers for reading corpus tables and identifying rows whose ids may be null or duplicated."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nightledger.storage.files import literal_path

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

_LOCATORS_PER_WORD, _MAX_FILTER_WORDS = 4, 1 << 22


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(literal_path(f"{data_dir}/{name}.parquet"))


def doc_locator() -> Column:
    """Return a document's lookup key: a non-null struct of its id and text hash."""
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    ).alias("locator")


def text_digest() -> Column:
    """Return the SHA-256 digest of the raw text, treating null as an empty string."""
    return F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("digest")


def min_locator(column: str = "locator") -> Column:
    """Return an aggregate that selects the locator with the smallest id. Null ids sort last."""
    sort_key = F.struct(F.isnull(f"{column}.doc_id"), F.col(column).alias("found"))
    return F.min(sort_key)["found"]


def fetch_texts(docs: DataFrame, targets: DataFrame) -> DataFrame:
    """Join ``text`` onto ``targets``, which must be materialized and unique on ``locator``.

    A blocked Bloom filter drops most non-matching documents before the shuffle. Its size is capped,
    so larger inputs only increase the false positive rate.
    """
    num_words = min(targets.count() // _LOCATORS_PER_WORD + 1, _MAX_FILTER_WORDS)
    word_index = F.pmod(F.xxhash64("locator"), num_words)
    bitmask = F.expr(
        " | ".join(f"shiftleft(1L, hash({seed}, locator))" for seed in range(3))
    )
    bloom = targets.groupBy(word_index.alias("word")).agg(
        F.bit_or(bitmask).alias("bits")
    )
    is_hit = (word_index == F.col("word")) & (
        F.col("bits").bitwiseAND(bitmask) == bitmask
    )
    candidates = docs.select(doc_locator(), "text").join(
        F.broadcast(bloom), is_hit, "left_semi"
    )
    return candidates.join(targets, "locator").dropDuplicates(["locator"])


def filter_kept_documents(docs: DataFrame, dedup_results: DataFrame) -> DataFrame:
    """Return one document for each ``locator`` flagged as ``kept`` in ``dedup_results``.

    Among rows with the same id and text, keep the first ordered by language, source and length.
    """
    kept_locators = dedup_results.filter("kept").select("locator")
    window = Window.partitionBy("locator").orderBy(
        *map(F.asc_nulls_last, DOCUMENT_COLUMNS[2:])
    )
    return (
        docs.select(doc_locator(), *DOCUMENT_COLUMNS)
        .join(kept_locators, "locator", "left_semi")
        .withColumn("twin", F.row_number().over(window))
        .filter("twin = 1")
        .select(*DOCUMENT_COLUMNS)
    )


def pack_row(columns: Sequence[str] = ("*",)) -> Column:
    """Pack ``columns`` into a ``row`` struct to avoid name collisions with intermediate columns."""
    return F.struct(*columns).alias("row")


def unpack_row(df: DataFrame, results: Mapping[str, Column]) -> DataFrame:
    """Unpack the ``pack_row`` struct and append ``results``, replacing columns of the same name."""
    names = [
        name for name in df.schema["row"].dataType.names if name.lower() not in results
    ]
    return df.select(
        *(F.col("row").getField(name).alias(name) for name in names),
        *(value.alias(name) for name, value in results.items()),
    )
