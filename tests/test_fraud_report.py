import random
from decimal import Decimal

import pytest

from nightledger.definitions import build_job_sql
from nightledger.model import OPEN_END
from nightledger.plans.fraud.incremental import ALERTS_TABLE, fraud_alerts_incremental
from nightledger.sources.tables import open_tables
from tests.support.tables import assert_same_rows, at, load_duckdb

RUN_TIME = at("2021-03-02 00:00:10")
EXPIRED = at("2021-03-02")
VALID = at("2030-01-01")
OPEN_VALIDITY = (at("2020-01-01"), OPEN_END, 0)

# Each card covers one test scenario. Transactions are (time, amount, result, terminal).
GUESSING_ATTEMPTS = [("10:00", 500, "REJECT", "T1"), ("10:05", 400, "REJECT", "T1")]
TRANSACTIONS_BY_CARD = {
    "expired": [("09:00", 10, "SUCCESS", "T1")],
    "listed": [("09:01", 10, "SUCCESS", "T1")],
    "ended": [("09:02", 10, "SUCCESS", "T1")],
    "travels": [
        ("10:00", 10, "SUCCESS", "T1"),
        ("10:59:59", 10, "SUCCESS", "T2"),
        ("12:00", 10, "SUCCESS", "T1"),
        ("13:00", 10, "SUCCESS", "T2"),
    ],
    "guesses": [*GUESSING_ATTEMPTS, ("10:19:59", 300, "SUCCESS", "T1")],
    "guesses slowly": [*GUESSING_ATTEMPTS, ("10:20", 300, "SUCCESS", "T1")],
    "guesses, stored twice": [*GUESSING_ATTEMPTS, ("10:10", 300, "SUCCESS", "T1")],
    "ended, stored twice": [("17:00", 10, "SUCCESS", "T1")],
    "goes nowhere": [
        ("16:00", 10, "SUCCESS", "T1"),
        ("16:30", 10, "SUCCESS", "unknown"),
    ],
    "unknown 1": [("15:00", 10, "SUCCESS", "T1")],
    "unknown 2": [("15:30", 10, "SUCCESS", "T2")],
}


def make_fraud_scenario_tables():
    known_cards = [
        card for card in TRANSACTIONS_BY_CARD if not card.startswith("unknown")
    ]
    duplicated_cards = [card for card in known_cards if card.endswith("twice")]
    passport_expiry = {"expired": EXPIRED, "listed": None}
    return {
        "fct_transactions": [
            (
                time,
                at(f"2021-03-01 {time}"),
                card,
                "PAYMENT",
                Decimal(amt),
                result,
                terminal,
            )
            for card, transactions in TRANSACTIONS_BY_CARD.items()
            for time, amt, result, terminal in transactions
        ],
        "dim_cards_hist": [
            (f"{card}  ", card, *OPEN_VALIDITY)
            for card in known_cards + duplicated_cards
        ],
        "dim_accounts_hist": [
            (card, EXPIRED if card.startswith("ended") else VALID, card, *OPEN_VALIDITY)
            for card in known_cards
        ],
        "dim_clients_hist": [
            (
                card,
                "L",
                "F",
                None,
                None,
                card,
                passport_expiry.get(card, VALID),
                "phone",
                *OPEN_VALIDITY,
            )
            for card in known_cards
        ],
        "dim_terminals_hist": [
            ("T1", "POS", "Москва", None, *OPEN_VALIDITY),
            ("T2", "POS", "Тверь", None, *OPEN_VALIDITY),
        ],
        "fct_blacklist": [("listed", VALID)],
    }


def test_incremental_alerts_match_full_rebuild(spark, awkward, warehouse_dir):
    db = load_duckdb(awkward)
    alerts_sql = f"""
        SELECT trans_id, trans_date, rule_no FROM ({build_job_sql("judged_transactions")})
        WHERE rule_no IS NOT NULL
    """
    before = set(db.sql(alerts_sql).fetchall())
    db.execute(
        "INSERT INTO fct_transactions SELECT * EXCLUDE (file_date, file_name, line_no) "
        f"FROM ({build_job_sql('well_formed_lines')})"
    )
    after = set(db.sql(alerts_sql).fetchall())
    assert before - after and after - before

    assert_same_rows(
        fraud_alerts_incremental(spark, awkward, warehouse_dir),
        [(*alert, "added") for alert in after - before]
        + [(*alert, "withdrawn") for alert in before - after],
    )
    assert_same_rows(
        open_tables(spark, warehouse_dir)[ALERTS_TABLE].drop("card_num").distinct(),
        after,
    )
    assert fraud_alerts_incremental(spark, awkward, warehouse_dir).isEmpty()
