from datetime import timedelta
from decimal import Decimal
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from nightledger.definitions import build_job_sql
from nightledger.jobs import JOBS
from nightledger.model import OPEN_END
from nightledger.plans.ingest.transactions import FACT_TABLE, QUARANTINE_TABLE
from nightledger.sources.tables import open_tables
from nightledger.storage.scratch import new_scratch_path
from nightledger.storage.warehouse import Warehouse, day_of_folder
from nightledger.streaming.activity import (
    SESSIONS_TABLE,
    read_closed_and_open_results,
    sessions_writer,
)
from nightledger.streaming.documents import (
    MATCHES_TABLE,
    RECENT_ENTRIES_TABLE,
    RECENT_TRANSACTIONS_TABLE,
    lookback_writer,
)
from nightledger.streaming.replay import ReplayFeed, replay_feeds
from nightledger.streaming.transactions import (
    LATE_TRANSACTIONS_TABLE,
    stream_hourly_totals,
    stream_transactions_ingest,
)
from tests.support.awkward import FILE_DATES, make_edge_case_bank
from tests.support.tables import (
    assert_matches_sql,
    assert_same_rows,
    at,
    make_df,
    write_tables,
)


def make_transaction(trans_id, event_time):
    return trans_id, event_time, "K", "PAYMENT", Decimal(1), "SUCCESS", "T"


@pytest.mark.parametrize("name", [name for name in JOBS if name.startswith("stream_")])
def test_job_recovers_from_failures_before_and_after_publish(
    spark, awkward, warehouse_dir, monkeypatch, name
):
    original_publish = Warehouse.publish
    call_counter = count(1)

    def flaky_publish(warehouse, draft):
        call_number = next(call_counter)
        if call_number != 2:
            original_publish(warehouse, draft)
        if call_number in (2, 4):
            raise InterruptedError

    monkeypatch.setattr(Warehouse, "publish", flaky_publish)
    for _ in range(2):
        with pytest.raises(StreamingQueryException, match="InterruptedError"):
            JOBS[name](spark, awkward, warehouse_dir)
    assert_matches_sql(
        JOBS[name](spark, awkward, warehouse_dir), awkward, build_job_sql(name)
    )


@pytest.mark.parametrize("name", ["stream_card_sessions", "stream_two_cities_alerts"])
@pytest.mark.parametrize("batches", [1, 5])
def test_results_are_independent_of_batch_boundaries(spark, awkward, name, batches):
    assert_matches_sql(
        JOBS[name](spark, awkward, batches=batches), awkward, build_job_sql(name)
    )


def test_out_of_order_rows_are_routed_to_late_table(spark, warehouse_dir):
    arrivals = [("1", "2025-03-02"), ("2", "2025-03-01"), ("2", "2025-03-02 00:10")]
    rows = [make_transaction(batch, at(time)) for batch, time in arrivals]
    warehouse = Warehouse(spark, warehouse_dir)
    feed = ReplayFeed(
        make_df(spark, FACT_TABLE, rows),
        F.col("trans_id").cast("int"),
        warehouse,
        SESSIONS_TABLE,
    )
    replay_feeds([feed], sessions_writer(feed.stream, warehouse))
    snapshot = warehouse.snapshot()
    assert_same_rows(snapshot[f"{SESSIONS_TABLE}_late"], rows[1:2])
    assert_same_rows(
        read_closed_and_open_results(snapshot, SESSIONS_TABLE),
        [("K", rows[0][1], rows[2][1], 2, 0, 2)],
    )


def test_replay_picks_up_new_source_rows(spark, tmp_path, warehouse_dir):
    source_data = make_edge_case_bank(seed=1)
    lines = [
        line for line in source_data["transaction_lines"] if line[1] < FILE_DATES[2]
    ]
    for available_lines in (lines[:100], lines, lines):
        data_dir = write_tables(
            tmp_path / "data", source_data | {"transaction_lines": available_lines}
        )
        ingested_df = stream_transactions_ingest(spark, data_dir, warehouse_dir)
    assert_matches_sql(
        ingested_df, data_dir, build_job_sql("stream_transactions_ingest")
    )
    quarantine_df = open_tables(spark, warehouse_dir)[QUARANTINE_TABLE]
    assert_matches_sql(
        quarantine_df, data_dir, build_job_sql("transactions_quarantine")
    )


def test_batches_clean_up_scratch_files(spark, small_bank, warehouse_dir):
    fs = Warehouse(spark).files
    scratch_dir = new_scratch_path(spark, "any").rpartition("/")[0]
    names_before = fs.names(scratch_dir, "*")
    JOBS["stream_terminal_reject_bursts"](spark, small_bank, warehouse_dir, batches=2)
    assert fs.names(scratch_dir, "*") == names_before


@pytest.mark.parametrize("tells_delivery_day", [True, False])
def test_future_dated_rows_are_buffered_until_their_event_date(
    spark, warehouse_dir, tells_delivery_day
):
    start = at("2025-03-01")
    minute = timedelta(minutes=1)
    rows = [
        make_transaction(str(day), start + timedelta(day) + i * minute)
        for day in range(3)
        for i in range(200)
    ]
    rows += [
        make_transaction("0", at("2025-03-03 00:00:30")),
        make_transaction("1", at("2031-01-01")),
    ]
    transactions_df = make_df(spark, FACT_TABLE, rows)
    day_offset = F.col("trans_id").cast("int")
    if tells_delivery_day:
        transactions_df = transactions_df.withColumn(
            "file_date", F.date_add(F.lit(start.date()), day_offset)
        )
    warehouse = Warehouse(spark, warehouse_dir)
    feed = ReplayFeed(transactions_df, day_offset, warehouse, SESSIONS_TABLE)
    replay_feeds([feed], sessions_writer(feed.stream, warehouse))

    snapshot = warehouse.snapshot()
    sessions_df = read_closed_and_open_results(snapshot, SESSIONS_TABLE)
    assert_same_rows(sessions_df.select("transactions"), [(200,), (200,), (201,)])
    assert f"{SESSIONS_TABLE}_late" not in snapshot
    assert_same_rows(snapshot[f"{SESSIONS_TABLE}_ahead"], rows[-1:])


def test_late_rows_within_grace_period_join_their_session(spark, warehouse_dir):
    arrivals = [("1", "10:00"), ("1", "10:30"), ("2", "10:15"), ("2", "12:00")]
    rows = [
        make_transaction(batch, at(f"2025-03-01 {time}")) for batch, time in arrivals
    ]
    warehouse = Warehouse(spark, warehouse_dir)
    feed = ReplayFeed(
        make_df(spark, FACT_TABLE, rows),
        F.col("trans_id").cast("int"),
        warehouse,
        SESSIONS_TABLE,
    )
    replay_feeds(
        [feed], sessions_writer(feed.stream, warehouse, grace=timedelta(hours=1))
    )
    assert_same_rows(
        warehouse.snapshot()[SESSIONS_TABLE], [("K", rows[0][1], rows[1][1], 3, 0, 3)]
    )


def test_closed_versions_are_written_once(spark, awkward, warehouse_dir):
    JOBS["stream_accounts_history"](spark, awkward, warehouse_dir)
    partition_dirs = open_tables(spark, warehouse_dir).folders("dim_accounts_hist")
    assert [day_of_folder(path) == OPEN_END.date() for path in partition_dirs] == [
        False
    ] * 3 + [True]


@pytest.mark.parametrize("months_ahead", [-1, 0, 1])
def test_lookback_matches_regardless_of_stream_lag_and_evicts_old_state(
    spark, tmp_path, warehouse_dir, months_ahead
):
    start = at("2025-01-01")
    open_validity = (at("2020-01-01"), OPEN_END, 0)
    source_data = {
        FACT_TABLE: [
            make_transaction(str(i), start + timedelta(hours=12 * i))
            for i in range(180)
        ],
        "fct_blacklist": [
            ("P", start + timedelta(days)) for days in (3, 30, 31, 31, 59, 80)
        ],
        "dim_cards_hist": [("K ", "A", *open_validity)],
        "dim_accounts_hist": [("A", None, "C", *open_validity)],
        "dim_clients_hist": [
            ("C", None, None, None, None, "P", None, None, *open_validity)
        ],
    }
    data_dir = write_tables(tmp_path / "data", source_data)
    tables = open_tables(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    transactions_feed = ReplayFeed(
        tables[FACT_TABLE], F.month("trans_date"), warehouse, "uses"
    )
    blacklist_batch = F.month("entry_dt") - months_ahead
    blacklist_feed = ReplayFeed(
        tables["fct_blacklist"], blacklist_batch, warehouse, "entries"
    )
    replay_feeds(
        [transactions_feed, blacklist_feed],
        lookback_writer(
            transactions_feed.stream, blacklist_feed.stream, tables, warehouse
        ),
    )

    snapshot = warehouse.snapshot()
    assert_matches_sql(
        snapshot[MATCHES_TABLE], data_dir, build_job_sql("stream_blacklist_lookback")
    )
    assert (
        snapshot[RECENT_TRANSACTIONS_TABLE].count() < 40
        and snapshot[RECENT_ENTRIES_TABLE].count() == 1
    )


def test_ingest_appends_to_fact_table_and_quarantines_malformed_lines(
    spark, small_bank, warehouse_dir
):
    ingested_df = stream_transactions_ingest(spark, small_bank, warehouse_dir)
    source_tables = open_tables(spark, small_bank)
    published_tables = open_tables(spark, warehouse_dir)
    assert_same_rows(
        published_tables[FACT_TABLE],
        source_tables[FACT_TABLE].union(ingested_df.drop("file_name", "line_no")),
    )
    quarantine_sql = build_job_sql("transactions_quarantine")
    assert (
        assert_matches_sql(
            published_tables[QUARANTINE_TABLE], small_bank, quarantine_sql
        )
        > 0
    )


def test_rows_for_closed_hourly_windows_are_routed_to_late_table(
    spark, small_bank, warehouse_dir
):
    hourly_totals = stream_hourly_totals(spark, small_bank, warehouse_dir).collect()
    late_count = sum(row.too_late for row in hourly_totals)
    assert (
        open_tables(spark, warehouse_dir)[LATE_TRANSACTIONS_TABLE].count()
        == late_count
        > 0
    )
