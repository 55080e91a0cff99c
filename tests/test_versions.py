from datetime import timedelta

import pytest

from nightledger.definitions import build_job_sql
from nightledger.jobs import JOBS
from nightledger.model import ACCOUNTS, OPEN_END
from nightledger.operators.slices import MIN_SLICE_ROWS_CONF
from nightledger.operators.versions import (
    current_versions,
    lookup_as_of,
    build_timeline,
)
from tests.support.awkward import FIRST_DAY, make_edge_case_bank
from tests.support.tables import (
    assert_matches_sql,
    assert_same_rows,
    at,
    make_df,
    write_tables,
)

HISTORY_ROWS = [
    ("A", None, "first", at("2025-01-01"), at("2025-01-09"), 0),
    ("A", None, "second", at("2025-01-10"), OPEN_END, 0),
    ("A", None, "second", at("2025-01-20"), at("2025-01-19"), 1),
    ("A", None, "back", at("2025-01-30"), OPEN_END, 0),
    ("A", None, "back", at("2025-01-30"), OPEN_END, 0),
    ("B", None, "named", at("2025-01-01"), OPEN_END, 0),
    ("B", None, None, at("2025-01-01"), OPEN_END, 0),
    ("C", None, "closed", at("2025-01-01"), at("2025-01-02"), 0),
]


def test_current_version_is_latest_active_row_with_nulls_last(spark):
    current_df = current_versions(
        make_df(spark, ACCOUNTS.history, HISTORY_ROWS), ACCOUNTS
    )
    assert_same_rows(current_df, [("A", None, "back"), ("B", None, None)])


def test_lookup_as_of(spark):
    expected = [
        ("A", at("2024-12-31 23:59:59.999999"), None),
        ("A", at("2025-01-01"), "first"),
        ("A", at("2025-01-09 12:00"), "first"),
        ("A", at("2025-01-10"), "second"),
        ("A", at("2025-01-20"), None),
        ("A", at("2025-02-01"), "back"),
        ("A", at("2025-02-01"), "back"),
        ("C", at("2025-02-01"), "closed"),
        ("unknown", at("2025-02-01"), None),
        (None, at("2025-02-01"), None),
    ]
    events_df = make_df(
        spark, "account_num string, used timestamp_ntz", [row[:2] for row in expected]
    )
    timeline = build_timeline(
        make_df(spark, ACCOUNTS.history, HISTORY_ROWS), ACCOUNTS, ["client"]
    )
    assert_same_rows(lookup_as_of(events_df, timeline, "account_num", "used"), expected)


def test_lookup_as_of_handles_thousands_of_versions_per_key_without_materializing(
    spark,
):
    start_times = [FIRST_DAY + timedelta(minutes=20 * i) for i in range(5000)]
    history = [
        ("A", None, str(i), start, OPEN_END, 0) for i, start in enumerate(start_times)
    ]
    expected = [
        ("A", start + timedelta(seconds=offset), str(i))
        for i, start in enumerate(start_times)
        for offset in (0, 1199)
    ]
    events_df = make_df(
        spark, "account_num string, used timestamp_ntz", [row[:2] for row in expected]
    )
    timeline = build_timeline(
        make_df(spark, ACCOUNTS.history, history), ACCOUNTS, ["client"]
    )
    result_df = lookup_as_of(events_df, timeline, "account_num", "used")
    assert_same_rows(result_df, expected)
    assert result_df.inputFiles() == []


@pytest.mark.parametrize("name", ["enrich_transactions_as_of", "fraud_report_as_of"])
def test_as_of_jobs_handle_keys_skewed_in_both_fact_and_history(
    spark, configure, tmp_path, name
):
    source_data = make_edge_case_bank(seed=4)
    for i in range(800):
        start = FIRST_DAY + timedelta(minutes=5 * i)
        source_data["dim_cards_hist"].append(("K0 ", f"A{i % 30}", start, OPEN_END, 0))
        source_data["dim_terminals_hist"].append(
            ("T0", "POS", f"city {i % 3}", None, start, OPEN_END, 0)
        )
    data_dir = write_tables(tmp_path, source_data)
    configure({MIN_SLICE_ROWS_CONF: "100"})
    assert_matches_sql(JOBS[name](spark, data_dir), data_dir, build_job_sql(name))
