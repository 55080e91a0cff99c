import random
import statistics

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from nightledger.operators.medians import lower_medians
from nightledger.operators.rows import repeat_rows
from nightledger.operators.running_sums import with_running_sums
from nightledger.operators.sequences import sequence_rows, with_neighbours
from nightledger.operators.slices import MIN_SLICE_ROWS_CONF, plan_slices
from tests.support.tables import assert_same_rows, make_df

SCHEMA = "owner string, place bigint, tag string, value bigint"
ORDER_COLUMNS = ["place", "tag", "value"]
NEIGHBOUR_OFFSETS = {
    "next": ("value", 1),
    "previous": ("tag", -1),
    "before_that": ("value", -2),
}


def make_skewed_rows(num_rows=3000, num_positions=400):
    rng = random.Random(7)
    return [
        (
            rng.choice(["hot", "hot", None, f"cold {rng.randrange(300)}", 'кл"юч ']),
            rng.randrange(num_positions),
            rng.choice([None, "a", "b"]),
            rng.choice([None, *range(-2, 6)]),
        )
        for _ in range(num_rows)
    ]


def reference_window_result(df):
    window = Window.partitionBy("owner").orderBy(*map(F.asc_nulls_last, ORDER_COLUMNS))
    return df.withColumns(
        {
            name: F.lead(column, offset).over(window)
            for name, (column, offset) in NEIGHBOUR_OFFSETS.items()
        }
    )


def max_partition_size(df):
    sizes_df = df.groupBy(F.spark_partition_id()).agg(
        F.count("*"), F.max(F.struct("*"))
    )
    return max(size for _, size, _ in sizes_df.collect())


@pytest.fixture(autouse=True)
def small_slices(configure):
    configure(
        {
            MIN_SLICE_ROWS_CONF: "1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


@pytest.mark.parametrize("distinct", [False, True])
@pytest.mark.parametrize("copies", [0, 1500])
def test_with_neighbours_matches_plain_window(spark, copies, distinct):
    df = make_df(spark, SCHEMA, make_skewed_rows() + [("hot", 200, "a", 3)] * copies)
    result_df = with_neighbours(
        df, ["owner"], ORDER_COLUMNS, NEIGHBOUR_OFFSETS, distinct=distinct
    )
    assert_same_rows(
        result_df, reference_window_result(df.distinct() if distinct else df)
    )


@pytest.mark.parametrize("copies", [0, 1500])
def test_lookup_after_sequencing_matches_left_join(spark, configure, copies):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    df = make_df(spark, SCHEMA, make_skewed_rows() + [("hot", 200, "a", 3)] * copies)
    lookup_rows = [
        ("hot", 100),
        ("hot", 300),
        ('кл"юч ', 0),
        ("cold 7", 0),
        (None, 0),
        ("absent", 0),
    ]
    lookup_df = make_df(spark, "owner string, start bigint", lookup_rows)
    joined_df = sequence_rows(df, ["owner"], ORDER_COLUMNS, NEIGHBOUR_OFFSETS).lookup(
        lookup_df, F.expr("place >= start")
    )
    join_condition = F.expr("owner = other AND place >= start")
    expected_df = reference_window_result(df).join(
        lookup_df.toDF("other", "start"), join_condition, "left"
    )
    assert_same_rows(joined_df, expected_df.drop("other"))


def test_with_neighbours_handles_empty_input(spark):
    assert (
        with_neighbours(
            make_df(spark, SCHEMA, []), ["owner"], ORDER_COLUMNS, NEIGHBOUR_OFFSETS
        ).collect()
        == []
    )


@pytest.mark.parametrize(
    "place, tag",
    [("id", "'a'"), ("0L", "string(id)"), ("0L", "'a'")],
    ids=["spread over time", "all at one time", "all copies"],
)
def test_hot_key_is_split_across_partitions(spark, place, tag):
    df = (
        spark.range(400_000)
        .selectExpr("'hot'", place, tag, "1L")
        .toDF("owner", *ORDER_COLUMNS)
    )
    assert (
        max_partition_size(
            with_neighbours(df, ["owner"], ORDER_COLUMNS, NEIGHBOUR_OFFSETS)
        )
        <= 160_000
    )


def test_only_hot_keys_are_sliced_and_slice_count_stays_bounded(spark):
    def build_plan(num_rows):
        df = spark.range(num_rows).selectExpr("if(id % 3 = 0, -1, id) AS owner", "id")
        return plan_slices(df, ["owner"], F.struct("owner", "id"))

    small_plan = build_plan(30_000)
    large_plan = build_plan(3_000_000)
    assert len(small_plan.busy_hashes) == len(large_plan.busy_hashes) == 1
    assert 0 < len(large_plan.cuts) < 2 * len(small_plan.cuts)


@pytest.mark.parametrize("copies", [0, 500])
def test_running_sums_match_brute_force(spark, copies):
    rows = [row for row in make_skewed_rows(900) if row[0] is not None] + [
        ("hot", 9, "a", 3)
    ] * copies
    lags = {"now": 0, "soon": 3, "late": 150, "ahead": -20}
    sum_specs = {name: (F.col("value"), lag) for name, lag in lags.items()}

    def expected_sum(owner, max_position):
        return sum(
            value or 0
            for key, position, _, value in rows
            if key == owner and position <= max_position
        )

    expected = [
        (*row, *(expected_sum(row[0], row[1] - lag) for lag in lags.values()))
        for row in rows
    ]
    result_df = with_running_sums(
        make_df(spark, SCHEMA, rows), "owner", "place", sum_specs
    )
    assert_same_rows(result_df, expected)


def test_lower_medians_match_brute_force(spark):
    rows = [row for row in make_skewed_rows() if row[0] is not None]
    counts_df = make_df(spark, SCHEMA, rows).groupBy("owner", "place").count()
    positions_by_owner = {
        owner: [row[1] for row in rows if row[0] == owner] for owner, *_ in rows
    }
    expected = [
        (key, statistics.median_low(positions))
        for key, positions in positions_by_owner.items()
        if len(positions) >= 2
    ]
    assert_same_rows(
        lower_medians(counts_df, "owner", "place", "count", min_weight=2), expected
    )


def test_repeat_rows_produces_exact_counts(spark):
    expected = [("once", 1), ("one lot", 50_000), ("more lots", 100_001)]
    df = make_df(spark, "name string, times bigint", [("never", 0), *expected])
    assert_same_rows(repeat_rows(df, F.col("times")).groupBy("name").count(), expected)
