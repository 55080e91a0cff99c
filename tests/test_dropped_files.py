import os
from datetime import date

import pytest
from nightledger.sources.transaction_files import read_lines, read_transactions
from tests.support.tables import assert_same_rows, at


@pytest.fixture
def folder(tmp_path):
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


def test_line_numbers_are_preserved_across_input_splits(spark, configure, folder):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    files = {
        "день [1] + 5%.csv": [f"строка {n}" * (n % 4) for n in range(300)],
        "short.csv": ["header", "", "last"],
    }
    for name, lines in files.items():
        (folder / name).write_text("\r\n".join(lines), encoding="utf-8-sig", newline="")
    expected = [
        (name, n, line)
        for name, lines in files.items()
        for n, line in enumerate(lines, 1)
    ]
    paths = [str(folder / name) for name in files]
    assert_same_rows(read_lines(spark, paths), expected)
    malformed_df = read_transactions(spark, {date(2025, 4, 1): paths}).malformed
    assert_same_rows(
        malformed_df.drop("file_date", "reason"),
        [row for row in expected if row[1] > 1],
    )
