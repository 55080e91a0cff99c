"""Tests that incremental jobs read only the day partitions they need."""

import re
from datetime import date
from decimal import Decimal

import pytest

from nightledger.functions.times import day_of
from nightledger.model import OPEN_END, SCHEMAS
from nightledger.plans.fraud.incremental import fraud_alerts_incremental
from nightledger.plans.ingest.transactions import FACT_TABLE, transactions_fact_rewrite
from nightledger.plans.marts.turnover import FACT_TOTALS_TABLE, daily_totals_restatement
from nightledger.sources.tables import open_warehouse
from nightledger.storage.warehouse import Snapshot, day_of_folder
from tests.support.tables import assert_same_rows, at, make_df, write_tables

# A synthetic transaction line that arrives four weeks late.
LATE_LINE = (
    "f.csv",
    date(2025, 4, 1),
    2,
    "late;2025-03-05 00:10:00;1;K;PAYMENT;SUCCESS;T2",
)


def make_transaction(trans_id, day):
    return (
        trans_id,
        at(f"2025-03-0{day} 23:30"),
        "K",
        "PAYMENT",
        Decimal(1),
        "SUCCESS",
        "T1",
    )


def make_bank_warehouse(spark, tmp_path, partition_by_day):
    terminals = [
        (name, "POS", name, None, at("2020-01-01"), OPEN_END, 0)
        for name in ("T1", "T2")
    ]
    tables = {
        FACT_TABLE: [make_transaction(str(day), day) for day in range(1, 10)],
        "dim_terminals_hist": terminals,
    }
    data_dir = write_tables(tmp_path / "data", tables)
    warehouse = open_warehouse(
        spark, data_dir, str(tmp_path / "warehouse"), list(SCHEMAS)
    )
    if partition_by_day:
        transactions_fact_rewrite(spark, data_dir, warehouse.root)
    return warehouse


@pytest.mark.parametrize("by_day", [True, False])
def test_incremental_alerts_read_only_partitions_near_new_lines(
    spark, tmp_path, monkeypatch, by_day
):
    warehouse = make_bank_warehouse(spark, tmp_path, by_day)
    fraud_alerts_incremental(spark, warehouse.root, warehouse.root)
    with warehouse.update() as draft:
        draft.replace(
            "transaction_lines", make_df(spark, "transaction_lines", [LATE_LINE])
        )

    original_read, input_files = Snapshot._read, []

    def read_spy(snapshot, name, folders):
        df = original_read(snapshot, name, folders)
        input_files.extend(df.inputFiles() if name == FACT_TABLE else ())
        return df

    monkeypatch.setattr(Snapshot, "_read", read_spy)
    changes_df = fraud_alerts_incremental(spark, warehouse.root, warehouse.root)
    assert_same_rows(changes_df, [("4", at("2025-03-04 23:30"), 3, "added")])
    scanned_days = set(re.findall(r"day=([\d-]+)", " ".join(input_files)))
    assert scanned_days == ({"2025-03-04", "2025-03-05"} if by_day else set())


@pytest.mark.parametrize("by_day", [True, False])
def test_daily_totals_are_recomputed_only_for_changed_partitions(
    spark, tmp_path, by_day
):
    warehouse = make_bank_warehouse(spark, tmp_path, by_day)
    daily_totals_restatement(spark, warehouse.root, warehouse.root)
    original_partitions = set(warehouse.snapshot().folders(FACT_TOTALS_TABLE))
    with warehouse.update() as draft:
        draft.append(
            FACT_TABLE,
            make_df(
                spark,
                FACT_TABLE,
                [make_transaction("3", 3), make_transaction("new", 3)],
            ),
            day_of("trans_date"),
        )

    totals_df = daily_totals_restatement(spark, warehouse.root, warehouse.root)
    expected = [(date(2025, 3, day), 2 if day == 3 else 1) for day in range(1, 10)]
    assert_same_rows(totals_df.select("trans_day", "old_rows"), expected)
    rewritten_partitions = (
        set(warehouse.snapshot().folders(FACT_TOTALS_TABLE)) - original_partitions
    )
    assert list(map(day_of_folder, rewritten_partitions)) == [date(2025, 3, 3)]
