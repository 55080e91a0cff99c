"""Queries that run each corpus operator with production settings on a table in ``data_dir``.

Large outputs such as token ids and texts are reported as SHA-256 digests so runs can be compared.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nightledger.llm.corpus import read_table
from nightledger.llm.embeddings.dedup import cluster_embeddings
from nightledger.llm.exact.dedup import deduplicate_corpus
from nightledger.llm.jaccard.join import cluster_by_jaccard
from nightledger.llm.language.identify import identify_languages, train_language_model
from nightledger.llm.mixing import mix_sources, assign_cyclic_weights
from nightledger.llm.pages.extraction import extract_main_text
from nightledger.llm.passages.dedup import remove_repeated_passages
from nightledger.llm.pieces.encoding import encode_and_decode
from nightledger.llm.sharding import assign_shards
from nightledger.llm.token_counts import count_tokens

SOURCE_WEIGHTS = (5, 2, 1)
PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048


def tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words each document contributes to a source mix the size of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    weights = assign_cyclic_weights(docs, SOURCE_WEIGHTS)
    mixed = mix_sources(docs, weights, share=1.0, max_repeats=3, keep=["doc_id"])
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "copies")


def piece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode every document into SentencePiece ids and decode it again."""
    docs = read_table(spark, data_dir, "documents")
    return encode_and_decode(docs, tokenizer_path(PIECE_MODEL, tokenizer_dir)).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        _sha256(F.array_join(F.col("ids").cast("array<string>"), ",")).alias(
            "ids_sha256"
        ),
        _sha256("decoded").alias("decoded_sha256"),
    )


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count tokens per document and flag documents that exceed the context window."""
    docs = read_table(spark, data_dir, "documents")
    token_counts = count_tokens(docs, tokenizer_path(WORD_TOKENIZER, tokenizer_dir))
    return token_counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose three-word shingles have a Jaccard similarity of at least 0.9."""
    clusters = cluster_by_jaccard(
        read_table(spark, data_dir, "documents"), width=3, threshold=0.9
    )
    return clusters.select("doc_id", "n_shingles", "component_id")


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings with the same label and a cosine similarity of at least 0.93."""
    return cluster_embeddings(read_table(spark, data_dir, "embeddings"), threshold=0.93)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to one of 24 shards of roughly equal byte size."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    checksum = F.crc32(F.coalesce("text", F.lit("")).cast("binary"))
    return assign_shards(docs.withColumn("text_crc32", checksum), shards=24).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    extracted = extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the corpus from training."""
    held_out = (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3).eqNullSafe(
        1
    )
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", held_out)
    model = train_language_model(docs.filter(~F.col("held_out")))
    return identify_languages(docs, model, keep=["doc_id", "held_out"])


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of at least 50 bytes that already appear in an earlier document."""
    return remove_repeated_passages(
        read_table(spark, data_dir, "documents"), length=50
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        _sha256("remaining").alias("kept_sha256"),
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with identical text, ignoring ASCII case, and mark the largest id as kept."""
    return deduplicate_corpus(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def _sha256(value: Column | str) -> Column:
    return F.sha2(value, 256)
