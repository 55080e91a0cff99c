import re

import pytest
from nightledger.operators import sequences

FACT_TABLE = "fct_transactions"


def test_partition_layout_has_no_capacity_for_new_hot_key(spark, monkeypatch):
    monkeypatch.setattr(sequences, "_ROWS_PER_TASK", 100)
    df = spark.range(1000).selectExpr("string(id) AS owner", "id AS place")
    layout = sequences.plan_partition_layout(
        df, "owner", ["place"], {"before": ("place", -1)}
    )
    added_df = df.filter("place < 150")
    assert layout.has_room_for(added_df)
    assert not layout.has_room_for(added_df.selectExpr("'busy' AS owner", "place"))
