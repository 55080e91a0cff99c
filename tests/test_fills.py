"""Tests that backward fill is exact and balanced across tasks, even when a hot key is sliced."""

import random
from datetime import timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from nightledger.operators.fills import backward_fill
from nightledger.operators.slices import MIN_SLICE_ROWS_CONF
from nightledger.plans.fraud.patterns import amount_guessing_chains
from tests.support.tables import at, write_tables

SCHEMA = "key string, place int, value int"


def make_sparse_rows():
    """Build a hot key with trailing nulls and gaps spanning several slices, plus small keys."""
    rng = random.Random(1)
    non_null_positions = {0, 1, 7, 900, 901, 1500, *rng.sample(range(1000, 1200), 60)}
    rows = [
        ("busy", position, position if position in non_null_positions else None)
        for position in range(2000)
    ]
    rows += [("ends in a null place", 1, None), ("ends in a null place", None, 5)]
    rows += [("a key without values", 1, None), ("single", 1, 3)]
    rng.shuffle(rows)
    return rows


def reference_fill(rows):
    next_value_by_key, filled = {}, set()
    for key, position, value in sorted(
        rows, key=lambda row: (row[1] is None, row[1]), reverse=True
    ):
        if value is not None:
            next_value_by_key[key] = value
        filled.add((key, position, next_value_by_key.get(key)))
    return filled


@pytest.mark.parametrize("slice_rows", ["1", "1000000"])
def test_backward_fill_matches_brute_force(spark, configure, slice_rows):
    configure({MIN_SLICE_ROWS_CONF: slice_rows})
    rows = make_sparse_rows()
    filled_df = backward_fill(
        spark.createDataFrame(rows, SCHEMA), "key", ["place"], "value"
    )
    actual = filled_df.collect()
    assert len(actual) == len(rows)
    assert set(map(tuple, actual)) == reference_fill(rows)


def test_empty_input_returns_no_rows(spark):
    assert backward_fill(
        spark.createDataFrame([], SCHEMA), "key", ["place"], "value"
    ).isEmpty()


def test_hot_key_is_distributed_across_partitions(spark, configure):
    configure({MIN_SLICE_ROWS_CONF: "1", "spark.sql.adaptive.enabled": "false"})
    rows = make_sparse_rows()
    filled_df = backward_fill(
        spark.createDataFrame(rows, SCHEMA), "key", ["place"], "value"
    )
    partitions = (
        filled_df.groupBy(F.spark_partition_id())
        .agg(F.count("value").alias("rows"))
        .collect()
    )
    assert max(partition.rows for partition in partitions) < len(rows) / 3


def test_detects_burst_of_amount_guessing_chains_on_one_card(
    spark, configure, tmp_path
):
    configure({MIN_SLICE_ROWS_CONF: "1"})
    # Synthetic chains of 1 to 400 rejections each, all on one card within a minute.
    lengths = [1, 2, 400, 3, *range(4, 30)]
    transactions = [
        (
            f"{chain_id:02d} {attempt:03d}",
            at("2025-03-01 12:00") + timedelta(seconds=chain_id),
            "card",
            "PAYMENT",
            Decimal(length + 1 - attempt),
            "REJECT" if attempt < length else "SUCCESS",
            ("north", "south", None)[attempt % 3],
        )
        for chain_id, length in enumerate(lengths)
        for attempt in range(length + 1)
    ]
    data_dir = write_tables(tmp_path, {"fct_transactions": transactions * 2})
    chains_df = amount_guessing_chains(spark, data_dir)
    assert sorted(
        chains_df.select("trans_id", "rejects", "first_amt", "terminals").collect()
    ) == [
        (f"{chain_id:02d} {length:03d}", length, length + 1, 2)
        for chain_id, length in enumerate(lengths)
        if length >= 2
    ]
