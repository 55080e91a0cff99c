"""Helpers for building small test tables and comparing results against DuckDB."""

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from nightledger.model import SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "date": pa.date32(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "decimal(18,2)": pa.decimal128(18, 2),
}

at = datetime.fromisoformat


def make_arrow_table(schema: str, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table. ``schema`` is a DDL string or a table name in ``SCHEMAS``."""
    fields = (field.split() for field in SCHEMAS.get(schema, schema).split(", "))
    arrow_schema = pa.schema(
        (name, _ARROW_TYPES[data_type]) for name, data_type in fields
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(schema, rows), SCHEMAS.get(schema, schema)
    )


def write_tables(data_dir: Path, tables: Mapping[str, Iterable[Sequence]]) -> str:
    """Write every table in ``SCHEMAS`` as Parquet; those missing from ``tables`` are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, ())), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def load_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Copy the tables in ``data_dir`` into a new in-memory DuckDB database."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(f"CREATE TABLE {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection


def to_multiset(rows: DataFrame | Iterable[Sequence]) -> Counter:
    """Count occurrences of each row, rounding floats to ten significant digits."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple(
            float(f"{value:.10g}") if isinstance(value, float) else value
            for value in row
        )
        for row in rows
    )


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    actual_counts = to_multiset(actual)
    expected_counts = to_multiset(expected)
    extra = actual_counts - expected_counts
    missing = expected_counts - actual_counts
    if extra or missing:
        raise AssertionError(
            f"{extra.total()} extra rows, such as {sorted(extra, key=str)[:3]}; "
            f"{missing.total()} of {expected_counts.total()} missing, such as {sorted(missing, key=str)[:3]}"
        )


def assert_matches_sql(actual_df: DataFrame, data_dir: str, query: str) -> int:
    """Assert that column names and rows match a DuckDB query over ``data_dir``; return the row count."""
    expected = load_duckdb(data_dir).sql(query)
    expected_rows = expected.fetchall()
    assert actual_df.columns == expected.columns
    assert_same_rows(actual_df, expected_rows)
    return len(expected_rows)
