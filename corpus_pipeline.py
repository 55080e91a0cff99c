"""Convert raw documents to training token ids: filter by language, deduplicate, mix and encode.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last return only the columns of ``documents``. Every stage accepts nulls in any column and
duplicate rows, and returns an empty result for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightledger.llm.corpus import DOCUMENT_COLUMNS, filter_kept_documents, read_table
from nightledger.llm.exact.dedup import deduplicate_corpus
from nightledger.llm.jaccard.join import cluster_by_jaccard
from nightledger.llm.language.identify import identify_languages, train_language_model
from nightledger.llm.mixing import apply_mix, mix_sources, assign_cyclic_weights
from nightledger.llm.pieces.encoding import encode_pieces
from nightledger.llm.queries import PIECE_MODEL, SOURCE_WEIGHTS, tokenizer_path
from nightledger.llm.support.steps import stepwise
from nightledger.storage.scratch import materialize

MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or scores below ``MIN_LANGUAGE_SCORE``.

    The language model is trained on the documents' own labels, which are left unchanged. If there
    are no labels, every document that contains a letter is kept.
    """
    model = train_language_model(docs)
    if not model.trees:
        return docs.filter(F.col("text").rlike(r"\p{L}")).select(*DOCUMENT_COLUMNS)
    scored = identify_languages(docs, model, keep=DOCUMENT_COLUMNS)
    return scored.filter(F.col("score") >= MIN_LANGUAGE_SCORE).select(*DOCUMENT_COLUMNS)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest id. Null text is treated as empty."""
    return filter_kept_documents(docs, deduplicate_corpus(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the smallest id in each cluster.

    Documents are clustered by Jaccard similarity of five-word shingles, with a threshold of 0.8.
    A text with no words forms its own cluster, and duplicate rows are collapsed into one.
    """
    return filter_kept_documents(docs, cluster_by_jaccard(docs, width=5, threshold=0.8))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match source weights that cycle through 5, 2 and 1.

    A document appears at most three times, always with its original id. A null source sorts last.
    """
    mixed = mix_sources(
        docs.select(*DOCUMENT_COLUMNS), assign_cyclic_weights(docs, SOURCE_WEIGHTS)
    )
    return apply_mix(mixed).select(*DOCUMENT_COLUMNS)


def encode_for_training(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's text with SentencePiece ``ids``. Null or empty text yields no tokens."""
    encoded = encode_pieces(
        docs, tokenizer_path(PIECE_MODEL), keep=["doc_id", "lang", "source"]
    )
    return encoded.withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("jaccard_join", drop_near_copies),
    ("source_mix", mix_to_weights),
    ("sentencepiece", encode_for_training),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    *upstream_stages, (last_name, last_stage) = STAGES
    with stepwise(spark) as scope:
        for name, stage in upstream_stages:
            docs = materialize(stage(spark, docs, sf_dir), name)
        return scope.outlive(last_stage(spark, docs, sf_dir), last_name)
