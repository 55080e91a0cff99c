import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa

from nightledger.llm.support.batches import (
    as_numpy,
    rebatch_by_bytes,
    rebatch_by_groups,
)
from nightledger.llm.support.links import label_components
from nightledger.llm.support.shared_keys import find_shared_keys
from nightledger.llm.support.tiles import assign_tiles
from tests.llm.samples import to_multiset, brute_force_components


def as_records(batch):
    owners = batch["owner"].take(batch["keys"].value_parent_indices())
    return {"key": batch["keys"].flatten().to_numpy(), "owner": owners.to_numpy()}


def test_batches_are_balanced_by_bytes():
    texts = ["x" * size for size in [10, 5000, 1, 1, *[92] * 100, 0]] + [None]
    batches = list(rebatch_by_bytes([pa.record_batch({"text": texts})], 1000))
    assert pa.concat_batches(batches)["text"].to_pylist() == texts
    assert all(len("".join(batch["text"].to_pylist()[:-1])) < 1000 for batch in batches)
    assert len(batches) <= 12


def test_groups_are_not_split_across_batches():
    keys = sorted(random.Random(0).choices(range(40), range(40), k=1000))
    batches = list(
        rebatch_by_groups(pa.table({"key": keys}).to_batches(7), ["key"], 200)
    )
    assert pa.concat_batches(batches)["key"].to_pylist() == keys
    assert sum(len(batch["key"].unique()) for batch in batches) == len(set(keys))
    assert len(batches) > 20


def test_finds_keys_with_multiple_distinct_owners(spark):
    rng = random.Random(1)
    rows = [(owner, [-1, *rng.choices(range(3000), k=6) * 2]) for owner in range(500)]
    records = {(key, owner) for owner, keys in rows for key in keys}
    owner_counts = Counter(key for key, _ in records)
    df = spark.createDataFrame(rows + rows[:1] * 50, "owner long, keys array<long>")
    result_df = find_shared_keys(df.repartition(5), as_records, len(records), {})
    assert set(to_multiset(result_df)) == {
        record for record in records if owner_counts[record[0]] > 1
    }


def test_hot_key_is_distributed_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})

    def assign_constant_key(batch):
        return {"key": np.zeros(len(batch)), "owner": as_numpy(batch, "owner")[0]}

    result_df = find_shared_keys(
        spark.range(20_000, numPartitions=2).toDF("owner"),
        assign_constant_key,
        20_000,
        {},
    )
    partition_sizes = to_multiset(result_df.selectExpr("spark_partition_id() AS task"))
    assert partition_sizes.total() == 20_000 and max(partition_sizes.values()) < 6000


def test_tiles_are_bounded_and_cover_each_pair_exactly_once(spark):
    members = [(node % 2, node, 1, node % 3 > 0, node % 5 > 0) for node in range(200)]
    members.append((2, 200, 1, True, False))
    schema = "group long, node long, weight long, on_left boolean, on_right boolean"
    tiles = defaultdict(list)
    for row in assign_tiles(spark.createDataFrame(members, schema), 10).collect():
        tiles[row.group, row.tile].append(row)
    actual_pairs = Counter(
        (left.node, right.node)
        for rows in tiles.values()
        for left in rows
        for right in rows
        if left.on_left and right.on_right
    )
    expected_pairs = [
        (a[1], b[1]) for a in members for b in members if a[0] == b[0] and a[3] and b[4]
    ]
    assert actual_pairs == Counter(expected_pairs)
    assert max(map(len, tiles.values())) < 40


def test_connected_components_span_edge_batches(spark):
    nodes = random.Random(2).sample(range(300), 300)
    edges = [(nodes[i], nodes[i + 1]) for i in range(299) if i % 100 != 99]
    components_df = label_components(
        spark.createDataFrame(edges, "node long, other long"), links_per_lot=100
    )
    labels = dict(components_df.collect())
    expected = brute_force_components(list(range(300)), edges)
    assert (
        len({(labels[node], expected[node]) for node in nodes})
        == len(set(labels.values()))
        == 3
    )
