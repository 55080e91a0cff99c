from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta
from pathlib import Path

import pytest

from nightledger.definitions import build_job_sql
from nightledger.plans.marts import estimates
from tests.support.tables import load_duckdb


@pytest.fixture(params=["awkward", "medium_bank"])
def bank(request):
    return request.getfixturevalue(request.param)


def query_located_transactions(data_dir, columns, condition):
    query = f"SELECT {columns} FROM ({build_job_sql('located_now')}) WHERE {condition}"
    return load_duckdb(data_dir).sql(query).fetchall()


def test_active_card_estimates_are_within_five_percent(spark, bank):
    cards = defaultdict(set)
    not_null_filter = "city IS NOT NULL AND card_num IS NOT NULL"
    for city, day, card in query_located_transactions(
        bank, "city, trans_date::DATE, card_num", not_null_filter
    ):
        cards[city, day].add(card)
    rows = estimates.approx_active_cards(spark, bank).collect()
    assert sorted(row[:2] for row in rows) == sorted(cards)
    for city, day, daily_estimate, weekly_estimate in rows:
        weekly_cards = set().union(
            *(cards[city, day - timedelta(offset)] for offset in range(7))
        )
        assert daily_estimate == pytest.approx(len(cards[city, day]), rel=0.05, abs=2)
        assert weekly_estimate == pytest.approx(len(weekly_cards), rel=0.05, abs=2)


def test_quantiles_are_observed_amounts_within_rank_tolerance(spark, bank):
    amounts_by_group = defaultdict(list)
    condition = "oper_result = 'SUCCESS' AND amt IS NOT NULL ORDER BY amt"
    for city, oper_type, amount in query_located_transactions(
        bank, "city, oper_type, amt", condition
    ):
        amounts_by_group[city, oper_type].append(amount)
    rows = estimates.approx_amount_quantiles(spark, bank).collect()
    assert len(rows) == len(amounts_by_group)
    for city, oper_type, transaction_count, *quantiles in rows:
        amounts = amounts_by_group[city, oper_type]
        assert transaction_count == len(amounts) and quantiles == sorted(quantiles)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            assert value in amounts
            assert (
                bisect_left(amounts, value) / transaction_count <= probability + 0.002
            )
            assert (
                bisect_right(amounts, value) / transaction_count >= probability - 0.002
            )


def test_heavy_hitters_satisfy_error_bounds(spark, bank):
    rows = (
        load_duckdb(bank)
        .sql("SELECT card_num, terminal FROM fct_transactions")
        .fetchall()
    )
    exact_counts = Counter(
        key for row in rows for key in zip(("card", "terminal"), row, strict=True)
    )
    heavy_hitters = {
        row[:2]: row for row in estimates.heavy_hitter_keys(spark, bank).collect()
    }
    frequent_keys = {
        key
        for key in exact_counts
        if exact_counts[key] >= 0.002 * len(rows) and key[1] is not None
    }
    assert frequent_keys and frequent_keys <= set(heavy_hitters)
    for key, row in heavy_hitters.items():
        assert key[1] is not None and row.total_rows == len(rows)
        assert exact_counts[key] >= 0.0015 * len(rows)
        assert 0 <= exact_counts[key] - row.est_rows <= 0.0005 * len(rows)


def test_prescreen_has_no_false_negatives_and_a_compact_summary(
    spark, bank, warehouse_dir
):
    db = load_duckdb(bank)
    blacklist_sql = "SELECT passport_num FROM fct_blacklist UNION SELECT passport_num FROM blacklist_sheets"
    blacklisted = {passport for (passport,) in db.sql(blacklist_sql).fetchall()} - {
        None
    }
    clients = dict(db.sql("SELECT client_id, passport_num FROM src_clients").fetchall())

    candidates = dict(
        estimates.blacklist_prescreen(spark, bank, warehouse_dir).collect()
    )
    assert {
        client for client, passport in clients.items() if passport in blacklisted
    } <= set(candidates)
    assert None not in candidates.values()
    assert (
        len(set(candidates.values()) - blacklisted)
        <= 0.01 * len(set(clients.values()) - blacklisted) + 3
    )
    summary_files = Path(warehouse_dir, estimates.BLACKLIST_SUMMARY_TABLE).rglob(
        "*.parquet"
    )
    assert (
        sum(file.stat().st_size for file in summary_files)
        <= 4 * len(blacklisted) + 1024
    )
