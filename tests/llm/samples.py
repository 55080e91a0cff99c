"""Small test corpora. All texts are synthetic, and some are deliberately malformed."""

import random
from collections import Counter

import duckdb
import pyarrow as pa

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
# Extra columns whose names collide with the operators' output and intermediate columns.
CONFLICTING_COLUMNS = (
    "row key size SHARD slot count kept digest locator owner node ids n_tokens score copies "
    "component lines host given_0 a.b"
).split()

_SYLLABLES = {
    "aa": "th er on an re he in ed nd ha".split(),
    "bb": "sch ung ei ü ich keit zu ß ver ä".split(),
    "cc": "ра но ст ко ни то ли ен во да".split(),
}


def random_words(rng: random.Random, num_words: int, lang: str = "aa") -> list[str]:
    return [
        "".join(rng.choices(_SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]


def random_text(seed: int, num_words: int, lang: str = "aa") -> str:
    return " ".join(random_words(random.Random(seed), num_words, lang))


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    """Return the text with random word substitutions, deletions and insertions."""
    words = text.split()
    for _ in range(num_edits):
        pos = rng.randrange(len(words) + 1)
        words[pos : pos + rng.randint(0, 1)] = random_words(rng, rng.randint(0, 1))
    return " ".join(words)


def make_edge_case_documents() -> list[tuple]:
    """Return ``(doc_id, text, lang, source)`` rows with nulls, duplicates, ties and extreme values."""
    base_text = random_text(1, 80)
    long_text = random_text(2, 400_000)
    return [
        (1, base_text, "aa", "web"),
        (1, base_text, "aa", "web"),
        (2, base_text.upper(), "aa", None),
        (3, base_text + " more", None, "web"),
        (None, base_text, "aa", "books"),
        (None, random_text(3, 30), None, None),
        (4, random_text(4, 40, "bb"), "bb", "books"),
        (4, random_text(5, 40, "cc"), "cc", "books"),
        (5, None, None, None),
        (6, "", "aa", ""),
        (7, " \t\r\n\x0b\x0c ", "aa", "web"),
        (8, "12 345 !", "bb", "web"),
        (9, "One\xa0word É 😀\x00▁ <|endoftext|>", "aa", "Ünï"),
        (-10, "two words", "aa", "web"),
        (11, " Two\nWORDS ", "aa", "web"),
        (2**62, long_text, "aa", "books"),
        (13, long_text + " end", "aa", "web"),
    ]


def with_conflicting_columns(spark, table: pa.Table, partitions: int = 3):
    for name in CONFLICTING_COLUMNS:
        table = table.append_column(name, pa.repeat("extra", len(table)))
    return spark.createDataFrame(table).repartition(partitions)


def make_documents_df(spark, rows, partitions: int = 3):
    """Build a documents DataFrame with conflicting extra columns. Omitted fields are null."""
    records = [dict(zip(DOCUMENTS_SCHEMA.names, row, strict=False)) for row in rows]
    return with_conflicting_columns(
        spark, pa.Table.from_pylist(records, DOCUMENTS_SCHEMA), partitions
    )


def to_multiset(df, *columns) -> Counter:
    return Counter(map(tuple, df.select(*columns or df.columns).collect()))


def run_reference_sql(query: str, data_dir: str) -> Counter:
    """Run a DuckDB query on the documents in ``data_dir`` and return the rows as a multiset."""
    with duckdb.connect() as conn:
        conn.read_parquet(f"{data_dir}/documents.parquet").create_view("documents")
        return Counter(conn.sql(query).fetchall())


def brute_force_components(ids: list, edges) -> list:
    """Return the smallest ID in each row's connected component, computed by brute force."""
    components = [{i} for i in range(len(ids))]
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            for i in merged:
                components[i] = merged
    return [
        min((ids[i] for i in component if ids[i] is not None), default=None)
        for component in components
    ]
