import pytest
from pyspark.sql import functions as F

from nightledger.functions.times import timestamp_ntz_lit
from nightledger.jobs import JOBS
from nightledger.model import CARDS, OPEN_END
from nightledger.operators import scd2
from nightledger.operators.versions import is_open
from nightledger.plans.history.upkeep import cards_inferred_members
from nightledger.plans.ingest.transactions import QUARANTINE_TABLE
from nightledger.sources.operational import ExportedSource
from nightledger.sources.tables import open_tables, open_warehouse
from nightledger.sources.transaction_files import malformed
from nightledger.storage.watermarks import WATERMARKS_TABLE
from tests.support.tables import assert_same_rows, at, write_tables

LONG_AGO = at("2020-01-01")
WATERMARK = at("2021-02-28")
RUN_TIME = at("2021-03-02 00:00:10")
DAY_BEFORE = at("2021-03-01 00:00:10")

STORED_ROWS = [
    ("untouched", "A1", LONG_AGO, OPEN_END, 0),
    ("deleted", "A2", LONG_AGO, at("2020-05-31"), 0),
    ("deleted", "A2b", at("2020-06-01"), OPEN_END, 0),
    ("changed", "A3", LONG_AGO, OPEN_END, 0),
    ("returns", "A4", LONG_AGO, at("2021-01-31"), 0),
    ("returns", "A4", at("2021-02-01"), at("2021-01-31"), 1),
    ("same time", "A6", at("2021-03-01 10:00"), OPEN_END, 0),
]
SOURCE_ROWS = [
    ("untouched", "stamped at the watermark", LONG_AGO, WATERMARK),
    ("changed", "A3new", LONG_AGO, at("2021-03-01 12:00")),
    ("returns", "A4new", LONG_AGO, at("2021-03-01 09:00")),
    ("new", "A5", at("2021-03-01 08:00"), None),
    ("same time", "A6new", LONG_AGO, at("2021-03-01 10:00")),
    ("undated", "A7", None, None),
]


def make_card_warehouse(spark, tmp_path, source_rows):
    data_dir = write_tables(
        tmp_path / "data", {CARDS.history: STORED_ROWS, CARDS.source: source_rows}
    )
    required_tables = [CARDS.history, WATERMARKS_TABLE]
    return data_dir, open_warehouse(
        spark, data_dir, str(tmp_path / "warehouse"), required_tables, WATERMARK
    )


def test_history_is_unchanged_without_changes_or_deletes(spark, awkward):
    tables = open_tables(spark, awkward)
    history_df = tables[CARDS.history]
    empty_changes_df = ExportedSource(tables).changes(CARDS, OPEN_END)
    deleted_keys_df = scd2.find_deleted_keys(history_df, history_df, CARDS)
    assert_same_rows(
        scd2.apply_changes(
            history_df, empty_changes_df, deleted_keys_df, CARDS, RUN_TIME
        ),
        history_df,
    )


def test_latest_change_leaves_one_open_version_per_key_and_is_idempotent(
    spark, awkward
):
    history_df = open_tables(spark, awkward)[CARDS.history]
    keys_df = history_df.select(CARDS.key).distinct()
    changes_df = keys_df.withColumns(
        {"account_num": F.lit("A"), "change_ts": timestamp_ntz_lit(at("2026-01-01"))}
    )
    updated_df = scd2.add_missing_versions(history_df, changes_df, CARDS)
    assert_same_rows(updated_df.filter(is_open()).select(CARDS.key), keys_df)
    assert_same_rows(
        scd2.add_missing_versions(updated_df, changes_df, CARDS), updated_df
    )


@pytest.mark.parametrize(
    "name",
    [
        "accounts_delete_keep_history",
        "clients_history_by_comparison",
        "clients_history_repair",
        "transactions_upsert",
    ],
)
def test_job_is_idempotent(spark, awkward, warehouse_dir, name):
    first_run_df = JOBS[name](spark, awkward, warehouse_dir)
    second_run_df = JOBS[name](spark, awkward, warehouse_dir)
    assert_same_rows(second_run_df.drop("outcome"), first_run_df.drop("outcome"))


def test_repeated_upsert_leaves_quarantine_unchanged(spark, awkward, warehouse_dir):
    for _ in range(2):
        JOBS["transactions_upsert"](spark, awkward, warehouse_dir)
    malformed_df = malformed(open_tables(spark, awkward)["transaction_lines"])
    assert_same_rows(open_tables(spark, warehouse_dir)[QUARANTINE_TABLE], malformed_df)


def test_inferred_cards_are_appended_once(spark, awkward, warehouse_dir):
    added_count = cards_inferred_members(spark, awkward, warehouse_dir).count()
    assert added_count > 0
    assert cards_inferred_members(spark, awkward, warehouse_dir).isEmpty()
    count_before, count_after = (
        open_tables(spark, path)[CARDS.history].count()
        for path in (awkward, warehouse_dir)
    )
    assert count_after == count_before + added_count
