from datetime import date, timedelta
from pathlib import Path

from nightledger.model import OPEN_END, TRANSACTION_COLUMNS
from nightledger.storage.warehouse import Warehouse, day_of_folder
from nightledger.streaming.documents import (
    RECENT_TRANSACTIONS_TABLE,
    stream_blacklist_lookback,
)
from tests.support.tables import at, write_tables


def test_state_stores_only_transactions_within_lookback_window(
    spark, tmp_path, warehouse_dir
):
    start = at("2025-03-01")
    open_validity = (start, OPEN_END, 0)
    transactions = [
        (
            f"{n:02d}",
            start + timedelta(days=n),
            "card",
            oper_type,
            None,
            "SUCCESS",
            "T1",
        )
        for n in range(20)
        for oper_type in ("PAYMENT", "PAYMENT", "DEPOSIT")
    ]
    tables = {
        "fct_transactions": transactions,
        "fct_blacklist": [("passport", at("2025-03-20"))] * 2,
        "dim_cards_hist": [("card", "account", *open_validity)],
        "dim_accounts_hist": [("account", None, "client", *open_validity)],
        "dim_clients_hist": [
            ("client", None, None, None, None, "passport", None, None, *open_validity)
        ],
    }
    data_dir = write_tables(tmp_path / "tables", tables)
    result_df = stream_blacklist_lookback(spark, data_dir, warehouse_dir, batches=1)

    assert sorted(int(row.trans_id) for row in result_df.collect()) == sorted(
        [*range(12, 20)] * 2
    )
    partition_dirs = Path(warehouse_dir, RECENT_TRANSACTIONS_TABLE).glob("*/day=*")
    assert min(day_of_folder(str(path)) for path in partition_dirs) == date(2025, 3, 14)
    assert (
        Warehouse(spark, warehouse_dir).snapshot()[RECENT_TRANSACTIONS_TABLE].columns
        == TRANSACTION_COLUMNS
    )
