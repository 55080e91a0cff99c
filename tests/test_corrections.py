"""Tests for backdated corrections, erasure and retention. All client data is synthetic."""

from datetime import date
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq

from nightledger.model import ACCOUNTS, CLIENTS, OPEN_END, WAREHOUSE_TABLES
from nightledger.plans.corrections.backdated import backdated_changes_restatement
from nightledger.plans.corrections.erasure import (
    FORMER_CLIENTS,
    former_clients_erasure,
)
from nightledger.plans.corrections.retention import (
    COLD_TABLE_TEMPLATE,
    warehouse_retention,
)
from nightledger.plans.fraud.enrichment import enrich_transactions_as_of
from nightledger.sources.tables import open_tables, open_warehouse
from tests.support.tables import assert_same_rows, at, write_tables

LONG_AGO = at("2020-01-01")
OPEN_VALIDITY = (LONG_AGO, OPEN_END, 0)


def march_timestamp(day):
    return at(f"2025-03-{day:02d}")


def make_bank_tables(passports, days):
    """Build a client, account and card per name, with one transaction on each given day."""
    return {
        "dim_cards_hist": [(f"{name} ", name, *OPEN_VALIDITY) for name in passports],
        "dim_accounts_hist": [
            (name, march_timestamp(1), name, *OPEN_VALIDITY) for name in passports
        ],
        "dim_clients_hist": [
            (name, name, "F", "P", None, passport, None, "phone", *OPEN_VALIDITY)
            for name, passport in passports.items()
        ],
        "fct_transactions": [
            (name, march_timestamp(day), name, "PAYMENT", Decimal(1), "SUCCESS", None)
            for name in passports
            for day in days
        ],
    }


def test_backdated_changes_apply_from_their_effective_dates(
    spark, tmp_path, warehouse_dir
):
    tables = make_bank_tables(
        {"renewed": "1", "listed": "2", "undated": "3"}, days=(5, 10, 25)
    )
    tables["dim_accounts_hist"] += [
        (
            "renewed",
            march_timestamp(2),
            "renewed",
            march_timestamp(10),
            march_timestamp(19),
            0,
        ),
        ("renewed", march_timestamp(3), "renewed", march_timestamp(20), OPEN_END, 0),
    ]
    tables["src_accounts"] = [
        ("renewed", march_timestamp(30), "renewed", LONG_AGO, march_timestamp(10)),
        ("undated", march_timestamp(30), "undated", None, None),
    ]
    entries = [
        (march_timestamp(25), "2"),
        (march_timestamp(25), "2"),
        (at("2025-03-31 00:00:01"), "3"),
        (None, "3"),
    ]
    tables["blacklist_sheets"] = [
        ("b.xlsx", date(2025, 4, 1), 2, *entry) for entry in entries
    ]
    data_dir = write_tables(tmp_path / "data", tables)

    first_run_changes = [
        ("renewed", march_timestamp(10), 2, "withdrawn"),
        ("listed", march_timestamp(25), 2, "withdrawn"),
        ("listed", march_timestamp(25), 1, "added"),
    ]
    for expected in (first_run_changes, []):
        assert_same_rows(
            backdated_changes_restatement(spark, data_dir, warehouse_dir), expected
        )
        published = open_tables(spark, warehouse_dir)
        assert_same_rows(published["fct_blacklist"], [("2", march_timestamp(25))])
        assert_same_rows(
            published[ACCOUNTS.history]
            .filter("client = 'renewed'")
            .drop("account_num", "client"),
            [
                (march_timestamp(1), LONG_AGO, march_timestamp(9), 0),
                (march_timestamp(30), march_timestamp(10), march_timestamp(19), 0),
                (march_timestamp(3), march_timestamp(20), OPEN_END, 0),
            ],
        )


def test_former_clients_are_erased_unless_blacklisted(spark, tmp_path, warehouse_dir):
    tables = make_bank_tables(
        {"left": "shared", "stays": "shared", "barred": "listed"}, days=(5, 6)
    )
    tables["src_clients"] = [("stays", *[None] * 9)]
    data_dir = write_tables(
        tmp_path / "data", tables | {"fct_blacklist": [("listed", march_timestamp(1))]}
    )
    retained_pii = [("shared", "stays F P", "phone"), ("listed", "barred F P", "phone")]
    expected = [
        (table, *pii, row_count)
        for table, row_count in ((CLIENTS.history, 1), ("rep_fraud", 2))
        for pii in [*retained_pii, (None, "  ", None)]
    ]
    for _ in range(2):
        assert_same_rows(
            former_clients_erasure(spark, data_dir, warehouse_dir), expected
        )
    former_clients_df = open_tables(spark, warehouse_dir)[FORMER_CLIENTS]
    assert_same_rows(former_clients_df, [("left", True), ("barred", False)])
    rows_per_file = [
        pq.read_table(file).to_pylist()
        for file in Path(warehouse_dir).rglob("*.parquet")
    ]
    names = {
        row.get("fio") or row.get("last_name") for rows in rows_per_file for row in rows
    }
    assert "stays F P" in names and not names & {"left", "left F P"}


def test_retention_preserves_all_rows_and_lookups_after_cutoff(
    spark, awkward, warehouse_dir
):
    cutoff = at("2025-03-30 00:10")
    original_tables = open_tables(spark, awkward)
    warehouse = open_warehouse(spark, awkward, warehouse_dir, WAREHOUSE_TABLES)
    first_run_df = warehouse_retention(spark, awkward, warehouse_dir, cutoff)
    assert_same_rows(
        warehouse_retention(spark, awkward, warehouse_dir, cutoff), first_run_df
    )

    published = warehouse.snapshot()
    for name in (CLIENTS.history, "fct_transactions"):
        assert not published[COLD_TABLE_TEMPLATE.format(name)].isEmpty()
        assert_same_rows(
            published[name].union(published[COLD_TABLE_TEMPLATE.format(name)]),
            original_tables[name],
        )
    recent_df = enrich_transactions_as_of(spark, awkward).filter(
        f"trans_date >= '{cutoff}'"
    )
    assert_same_rows(enrich_transactions_as_of(spark, warehouse_dir), recent_df)
