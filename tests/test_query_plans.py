"""Tests for the physical plan properties that job performance depends on at scale."""

import re

import pytest
from pyspark.sql import functions as F

from nightledger.jobs import JOBS
from nightledger.model import CLIENTS
from nightledger.operators import scd2
from nightledger.operators.lookups import lookup
from nightledger.operators.slices import MIN_SLICE_ROWS_CONF
from nightledger.sources.operational import ExportedSource
from nightledger.sources.tables import open_tables
from tests.support.calendar import SAMPLE_RUN_TIME, SAMPLE_WATERMARK

LARGE_TABLE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    MIN_SLICE_ROWS_CONF: "200",
}


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


def test_scan_pushes_down_watermark_filter_and_prunes_columns(
    spark, small_bank, plan_of
):
    source = ExportedSource(open_tables(spark, small_bank))
    changes_plan = plan_of(source.changes(CLIENTS, SAMPLE_WATERMARK))
    assert "PushedFilters: [Or(GreaterThan(update_dt" in changes_plan
    assert "ReadSchema: struct<client_id:string>" in plan_of(source.keys(CLIENTS))


def test_scd2_load_shuffles_full_history_rows_once(spark, configure, awkward, plan_of):
    configure(LARGE_TABLE_SETTINGS)
    tables = open_tables(spark, awkward)
    source = ExportedSource(tables)
    history_df = tables[CLIENTS.history]
    changes_df = source.changes(CLIENTS, SAMPLE_WATERMARK)
    deleted_keys_df = scd2.find_deleted_keys(history_df, source.keys(CLIENTS), CLIENTS)
    plan = plan_of(
        scd2.apply_changes(
            history_df, changes_df, deleted_keys_df, CLIENTS, SAMPLE_RUN_TIME
        )
    )
    assert len(re.findall(r"\) Exchange\nInput .*phone#.*effective_from#", plan)) == 1


def test_lookup_between_aggregations_uses_skew_join_for_hot_key(
    spark, configure, plan_of
):
    configure(
        LARGE_TABLE_SETTINGS
        | {
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    skewed_key = F.expr("if(id % 10 > 0, 'hot', string(id % 999))")
    skewed_df = spark.range(200_000, numPartitions=8).withColumn("card", skewed_key)
    lookup_df = (
        spark.range(999).groupBy(F.col("id").cast("string").alias("card")).count()
    )
    totals_df = (
        lookup(skewed_df, lookup_df, "card")
        .groupBy("card")
        .agg(F.sum("id"), F.sum("count"))
    )
    assert len(totals_df.collect()) == 1000
    assert "SortMergeJoin(skew=true)" in plan_of(totals_df)


@pytest.mark.parametrize("slice_rows", ["200", "1000000"])
def test_fraud_rules_shuffle_transactions_only_by_terminal_and_card(
    spark, configure, awkward, plan_of, slice_rows
):
    configure(LARGE_TABLE_SETTINGS | {MIN_SLICE_ROWS_CONF: slice_rows})
    plan = plan_of(JOBS["fraud_daily_summary"](spark, awkward))
    assert len(re.findall(r"\) Exchange\nInput .*trans_date#", plan)) == 2


@pytest.mark.parametrize(
    "name",
    [
        "enrich_transactions",
        "fraud_daily_summary",
        "other_city_within_hour",
        "report_fanout_audit",
        "terminal_risk_ranking",
    ],
)
def test_job_plan_does_not_assume_small_tables(
    spark, configure, awkward, plan_of, name
):
    configure(LARGE_TABLE_SETTINGS)
    plan = plan_of(JOBS[name](spark, awkward))
    assert not re.search("Broadcast|Cartesian|SinglePartition|EvalPython", plan)
