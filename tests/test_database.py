"""Tests for the JDBC source, using an in-memory Derby database in the test JVM."""

from uuid import uuid4

import pytest

from nightledger.model import ACCOUNTS, CARDS
from nightledger.sources.database import SETTINGS_PREFIX, DatabaseSource
from tests.support.calendar import SAMPLE_WATERMARK
from tests.support.tables import assert_same_rows, at

# Dummy password; Derby does not check it.
PASSWORD = "not-a-real-secret"

CHANGED_ROWS = [
    ("0001  ", "Счёт " * 40, at("2020-01-01"), at("2025-03-31 00:00:01")),
    ("0002", None, at("2025-04-01 23:59:59.250"), None),
    ("0003", "", None, at("2025-04-02")),
]
UNCHANGED_ROWS = [
    ("at the watermark", "A", at("2022-06-01"), SAMPLE_WATERMARK),
    ("updated before created", "A", at("2025-04-03"), at("2024-01-01")),
    ("undated", "A", None, None),
]


@pytest.fixture(scope="module")
def settings(spark):
    jvm = spark._jvm
    url = f"jdbc:derby:memory:{uuid4().hex}"
    jvm.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    connection = jvm.java.sql.DriverManager.getConnection(f"{url};create=true")
    execute = connection.createStatement().execute
    audit_columns = "create_dt TIMESTAMP, update_dt TIMESTAMP"
    execute(
        f"CREATE TABLE issued (card_num VARCHAR(30), account VARCHAR(200), {audit_columns}, pin INT)"
    )
    execute(
        f"CREATE TABLE accounts (account CHAR(9), valid_to DATE, client CHAR(9), {audit_columns})"
    )
    for row in CHANGED_ROWS + UNCHANGED_ROWS:
        values = ", ".join("NULL" if value is None else f"'{value}'" for value in row)
        execute(f"INSERT INTO issued VALUES ({values}, 0)")
    connection.close()
    return {"url": url, "password": PASSWORD, "table.cards": "issued"}


@pytest.mark.parametrize("connections", ["1", "2", "7"])
def test_partitioned_read_returns_each_row_once(spark, settings, connections):
    source = DatabaseSource(spark, settings | {"connections": connections})
    expected = [(*row, row[3] or row[2]) for row in CHANGED_ROWS]
    assert_same_rows(source.changes(CARDS, SAMPLE_WATERMARK), expected)
    assert_same_rows(
        source.keys(CARDS), [row[:1] for row in CHANGED_ROWS + UNCHANGED_ROWS]
    )


def test_empty_table_returns_no_changes(spark, settings):
    assert (
        DatabaseSource(spark, settings).changes(ACCOUNTS, SAMPLE_WATERMARK).collect()
        == []
    )


def test_filter_is_pushed_down_and_plan_omits_credentials(
    spark, configure, settings, capsys
):
    configure({SETTINGS_PREFIX + name: value for name, value in settings.items()})
    changes_df = DatabaseSource.from_session(spark).changes(CARDS, SAMPLE_WATERMARK)
    changes_df.explain("formatted")
    plan = capsys.readouterr().out
    predicates = [
        partition.toString() for partition in changes_df._jdf.rdd().partitions()
    ]
    assert predicates and all(
        "update_dt > {ts '2025-03-31 00:00:00'}" in predicate
        for predicate in predicates
    )
    assert ") Filter" not in plan and "PIN" not in plan
    assert PASSWORD not in plan and settings["url"] not in plan


def test_jdbc_url_is_required(spark):
    with pytest.raises(ValueError, match="source.url"):
        DatabaseSource.from_session(spark)
