import random
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from nightledger.llm.corpus import read_table
from nightledger.llm.queries import document_shards
from nightledger.llm.sharding import assign_shards, write_shards
from tests.llm.samples import to_multiset, make_documents_df


def shard_sizes(rows):
    """Return each shard's size in bytes, asserting that its slots are contiguous from zero."""
    rows_by_shard = defaultdict(list)
    for row in rows:
        rows_by_shard[row.shard].append(row)
    for shard_rows in rows_by_shard.values():
        assert sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
    return {
        shard: sum(row.size for row in shard_rows)
        for shard, shard_rows in rows_by_shard.items()
    }


def test_shards_are_balanced_despite_duplicate_skew(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(0)
    texts = [f"{i} " + "é" * rng.randrange(100) for i in range(6000)] + [
        "x" * 150
    ] * 3000
    texts += [f"pair {i}" for i in range(300)] * 2
    sharded_df = assign_shards(make_documents_df(spark, enumerate(texts)), 24)
    results = sharded_df.withColumn("task", F.spark_partition_id()).collect()
    sizes = shard_sizes(results)
    assert sorted(sizes) == list(range(24))
    assert max(abs(size - sum(sizes.values()) / 24) for size in sizes.values()) <= 212
    assert (
        len({(row.text, row.shard) for row in results if row.text.startswith("pair")})
        == 300
    )
    assert max(Counter(row.task for row in results).values()) < len(texts) / 3

    configure({"spark.sql.shuffle.partitions": "31"})
    repartitioned_df = assign_shards(
        make_documents_df(spark, enumerate(texts), partitions=5), 24
    )
    expected_assignments = Counter((row.doc_id, row.shard, row.slot) for row in results)
    assert (
        to_multiset(repartitioned_df, "doc_id", "shard", "slot") == expected_assignments
    )


@pytest.mark.parametrize("shards", [1, 3, 100])
def test_handles_edge_case_rows(odd_docs, odd_rows, shards):
    results = assign_shards(odd_docs, shards).drop("text").collect()
    expected = Counter(
        (row[0], len((row[1] or "").encode()) + 8, "extra") for row in odd_rows
    )
    assert Counter((row.doc_id, row.size, row.key) for row in results) == expected
    assert set(shard_sizes(results)) <= set(range(shards))


def test_handles_empty_input(no_docs):
    assert assign_shards(no_docs, 24).collect() == []


def test_writes_output_partitioned_by_shard(spark, tmp_path):
    write_shards(
        make_documents_df(spark, [(i, f"text {i}") for i in range(90)]),
        f"{tmp_path}/out",
        3,
    )
    assert sorted(shard_sizes(spark.read.parquet(f"{tmp_path}/out").collect())) == [
        0,
        1,
        2,
    ]


def test_query_uses_one_shuffle_and_no_python_udfs(spark, small_bank):
    sharded_df = document_shards(spark, small_bank)
    plan = sharded_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Python" not in plan and "Arrow" not in plan
    texts = to_multiset(read_table(spark, small_bank, "documents"), "doc_id", "text")
    checksums = Counter((doc_id, zlib.crc32(text.encode())) for doc_id, text in texts)
    assert to_multiset(sharded_df, "doc_id", "text_crc32") == checksums
