"""Boundary tests for the fraud rules and related jobs, using synthetic rows and hand-computed results."""

from datetime import date, timedelta
from decimal import Decimal

import pytest

from nightledger.jobs import JOBS
from nightledger.model import OPEN_END
from tests.support.tables import assert_same_rows, at, write_tables

LONG_AGO = at("2020-01-01")
NOON = at("2025-03-01 12:00")
SECOND = timedelta(seconds=1)


def make_transaction(
    trans_id, card, seconds=0, terminal="Tver", amt=1, result="SUCCESS"
):
    amount = None if amt is None else Decimal(amt)
    return trans_id, NOON + seconds * SECOND, card, "PAYMENT", amount, result, terminal


def version(*values, since=LONG_AGO, until=OPEN_END, deleted=0):
    return *values, since, until, deleted


def client(client_id, passport_valid_to=None, **validity):
    return version(
        client_id,
        "L",
        "F",
        None,
        None,
        client_id,
        passport_valid_to,
        "phone",
        **validity,
    )


def make_holder_tables(*keys):
    """Build linked dimension tables, using each key as the card, account, client and passport ID."""
    return {
        "dim_cards_hist": [version(f"{key}  ", key) for key in keys],
        "dim_accounts_hist": [version(key, None, key) for key in keys],
        "dim_clients_hist": [client(key) for key in keys],
    }


def make_guessing_transactions(
    card, amounts=(3, 2, 1), seconds=(0, 1, 2), results=("REJECT", "REJECT", "SUCCESS")
):
    attempts = zip(seconds, amounts, results, strict=True)
    return [
        make_transaction(card, card, offset, amt=amt, result=result)
        for offset, amt, result in attempts
    ]


def make_trip_transactions(card, seconds, destination="Pskov"):
    return [
        make_transaction(f"{card} leaves", card),
        make_transaction(f"{card} returns", card, seconds, destination),
    ]


TERMINALS = [version(city, "POS", city, None) for city in ("Tver", "TVER", "Pskov")]
TRIP_TRANSACTIONS = [
    *make_trip_transactions("just in time", 3599),
    *make_trip_transactions("an hour", 3600),
    *make_trip_transactions("at once", 0),
    *make_trip_transactions("capitals", 1, "TVER"),
    *make_trip_transactions("stays", 1, "Tver"),
    *make_trip_transactions("unknown", 1, None),
    *make_trip_transactions("twice", 1) * 2,
    *make_trip_transactions(None, 1),
]
GUESSING_TRANSACTIONS = [
    *make_guessing_transactions("just in time", seconds=(0, 1, 1199)),
    *make_guessing_transactions("twenty minutes", seconds=(0, 1, 1200)),
    *make_guessing_transactions("level", amounts=(3, 2, 2)),
    *make_guessing_transactions("null before", amounts=(None, -1, -2)),
    *make_guessing_transactions("null at last", amounts=(3, 2, None)),
    *make_guessing_transactions("lower case", results=("reject", "REJECT", "SUCCESS")),
    *make_guessing_transactions("twice") * 2,
]


@pytest.fixture
def run(spark, tmp_path):
    def run_job(job_name, **tables):
        return JOBS[job_name](
            spark, write_tables(tmp_path, {"dim_terminals_hist": TERMINALS} | tables)
        )

    return run_job


def test_as_of_report_deduplicates_and_nulls_match_no_rule(run):
    transactions = TRIP_TRANSACTIONS + [
        (trans_id, time + timedelta(1), *rest)
        for trans_id, time, *rest in GUESSING_TRANSACTIONS
    ]
    result_df = run("fraud_report_as_of", fct_transactions=transactions).select(
        "card_num", "rule_no"
    )
    two_cities_alerts = [
        (card, 3) for card in ("just in time", "at once", "capitals", "twice")
    ]
    assert_same_rows(result_df, [*two_cities_alerts, ("just in time", 4), ("twice", 4)])


def test_as_of_jobs_respect_blacklist_expiry_and_deletion_boundaries(run):
    tables = make_holder_tables("listed", "expires", "deleted")
    tables["dim_clients_hist"][1] = client("expires", NOON)
    tables["dim_cards_hist"].append(
        version("deleted", "deleted", since=NOON, deleted=1)
    )
    tables["fct_blacklist"] = [("listed", NOON), ("deleted", LONG_AGO)]
    transactions = [
        make_transaction(f"{card} {offset}", card, offset)
        for card in ("listed", "expires", "deleted")
        for offset in (-1, 0, 1)
    ]
    result_df = run(
        "fraud_report_as_of", **tables, fct_transactions=transactions
    ).select("trans_id")
    assert_same_rows(
        result_df, [("listed 0",), ("listed 1",), ("expires 1",), ("deleted -1",)]
    )
    enriched_df = run(
        "enrich_transactions_as_of", **tables, fct_transactions=transactions * 2
    )
    unmatched_df = enriched_df.filter("client_id IS NULL").select("trans_id")
    assert_same_rows(unmatched_df, [("deleted 0",), ("deleted 1",)] * 2)


def test_reconciliation_distinguishes_duplicates_false_positives_and_false_negatives(
    run,
):
    tables = make_holder_tables("listed", "twice") | {
        "fct_blacklist": [("listed", NOON)] * 2
    }
    transactions = [
        make_transaction("before", "listed", -1),
        make_transaction("after", "listed"),
        *make_guessing_transactions("twice") * 2,
    ]
    result_df = run(
        "fraud_report_reconciliation", **tables, fct_transactions=transactions
    )
    assert_same_rows(
        result_df, [(NOON.date(), 1, 4, 1, 1, 0), (NOON.date(), 4, 0, 0, 0, 1)]
    )


def test_lifetime_includes_start_time_and_excludes_deletion_time(run):
    deleted_at = NOON + 10 * SECOND
    cards = [
        version("K ", "A", since=NOON),
        version("K ", "A", since=deleted_at, deleted=1),
    ]
    transactions = [
        make_transaction("1", card, seconds)
        for card in ("K", "unknown")
        for seconds in (-1, 0, 9, 10, 10)
    ]
    assert_same_rows(
        run(
            "uses_outside_lifetime", dim_cards_hist=cards, fct_transactions=transactions
        ),
        [
            ("cards", "K", "not_yet_known", 1, NOON - SECOND, NOON - SECOND, 1),
            ("cards", "K", "deleted", 1, deleted_at, deleted_at, 1),
        ],
    )


def test_arrival_delay_is_measured_in_calendar_days(run):
    times = [
        "03-31 23:59:59",
        "04-01 00:00:00",
        "04-01 00:00:00",
        "04-02 00:00:00",
        "04-31 bad",
    ]
    lines = [
        ("f", date(2025, 4, 1), 2 + i, f"1;2025-{time};2;K;;;")
        for i, time in enumerate(times)
    ]
    result_df = run("late_arrival_profile", transaction_lines=lines)
    assert_same_rows(result_df, [(-1, 1, 2, 0.25), (0, 2, 4, 0.75), (1, 1, 2, 1.0)])


def test_compromise_lookback_spans_one_hour_to_two_weeks_before_fraud(run):
    two_weeks = 14 * 86_400
    delays = {
        "a": 3600,
        "b": two_weeks,
        "c": 9000,
        "too close": 3599,
        "too early": two_weeks + 1,
    }
    transactions = [row for card in delays for row in make_trip_transactions(card, 1)]
    delays |= {"exposed": 3600, "came later": 3599, "also exposed": two_weeks}
    transactions += [
        make_transaction("visit", card, -delay, "skimmed")
        for card, delay in delays.items()
    ] * 2
    result_df = run("common_points_of_compromise", fct_transactions=transactions)
    time_range = (NOON - two_weeks * SECOND, NOON - 3600 * SECOND)
    assert_same_rows(result_df, [("skimmed", 8, 3, *time_range, 2, (3 / 8) / (3 / 18))])
