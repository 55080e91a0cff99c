from datetime import date
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from nightledger.session import run_concurrently
from nightledger.storage.files import FileSystem
from nightledger.storage.scratch import materialize, new_scratch_path, scratch_scope
from nightledger.storage.warehouse import PublicationConflict, Warehouse
from tests.support.tables import assert_same_rows, make_df


@pytest.fixture
def warehouse(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "a [strange] {name} 100%"))
    with warehouse.update() as draft:
        draft.replace("numbers", spark.range(2))
    return warehouse


def test_draft_becomes_visible_atomically_on_publish(spark, warehouse):
    with warehouse.update() as draft:
        assert_same_rows(draft.append("numbers", spark.range(7, 8)), [(7,)])
        draft.replace("others", spark.range(1))
        draft.notes["step"] = 1
        assert (draft["numbers"].count(), warehouse.snapshot()["numbers"].count()) == (
            3,
            2,
        )
        assert "others" not in warehouse.snapshot()
    snapshot = warehouse.snapshot()
    assert_same_rows(snapshot["numbers"], [(0,), (1,), (7,)])
    assert "others" in snapshot and snapshot.notes == {"step": 1}


def test_failed_update_publishes_nothing(spark, warehouse):
    with pytest.raises(RuntimeError), warehouse.update() as draft:
        draft.replace("numbers", spark.range(5))
        raise RuntimeError
    assert warehouse.snapshot()["numbers"].count() == 2


def test_overwriting_table_from_itself_preserves_snapshot_isolation(warehouse):
    old_snapshot = warehouse.snapshot()
    with warehouse.update() as draft:
        draft.replace("numbers", draft["numbers"].selectExpr("id + 10 AS id"))
    assert_same_rows(old_snapshot["numbers"], [(0,), (1,)])
    assert_same_rows(warehouse.snapshot()["numbers"], [(10,), (11,)])


def test_concurrent_updates_to_different_tables_both_publish(spark, warehouse):
    with warehouse.update() as outer_draft, warehouse.update() as inner_draft:
        outer_draft.replace("numbers", spark.range(3))
        inner_draft.replace("others", spark.range(4))
    assert [warehouse.snapshot()[name].count() for name in ("numbers", "others")] == [
        3,
        4,
    ]


def test_concurrent_updates_to_same_table_conflict_on_second_publish(spark, warehouse):
    with pytest.raises(PublicationConflict, match="numbers"):
        with warehouse.update() as outer_draft, warehouse.update() as inner_draft:
            outer_draft.append("numbers", spark.range(3))
            inner_draft.append("numbers", spark.range(4))
    assert warehouse.snapshot()["numbers"].count() == 6


def test_only_one_concurrent_writer_claims_a_version(spark, tmp_path):
    fs = FileSystem(spark, str(tmp_path))
    path = tmp_path / "1.json"
    claims = run_concurrently(
        spark, {i: partial(fs.claim, str(path), str(i)) for i in range(8)}
    )
    assert [str(i) for i, succeeded in claims.items() if succeeded] == [
        path.read_text()
    ]
    assert list(tmp_path.iterdir()) == [path]


def test_replacing_day_partition_leaves_other_partitions_unchanged(spark, warehouse):
    first_day = date(2025, 3, 1)
    second_day = date(2025, 3, 2)
    schema = "sold date, units int"
    partition_col = F.col("sold")
    with warehouse.update() as draft:
        draft.replace(
            "sales",
            make_df(spark, schema, [(first_day, 1), (second_day, 2)]),
            partition_col,
        )
        unchanged_dir = draft.folders("sales")[0]
        draft.detach_days("sales", lambda day: day == second_day)
        draft.append("sales", make_df(spark, schema, [(second_day, 9)]), partition_col)
    assert_same_rows(warehouse.snapshot()["sales"], [(first_day, 1), (second_day, 9)])
    assert unchanged_dir.endswith("day=2025-03-01") and unchanged_dir in draft.folders(
        "sales"
    )


def test_append_rejects_schema_mismatch(spark, warehouse):
    with pytest.raises(ValueError, match="does not fit"), warehouse.update() as draft:
        draft.append("numbers", spark.range(1).selectExpr("string(id) AS id"))


def test_superseded_and_orphaned_folders_are_listed_as_unused(spark, warehouse):
    superseded_dirs = warehouse.snapshot().folders("numbers")
    with pytest.raises(RuntimeError), warehouse.update() as failed_draft:
        failed_draft.replace("others", spark.range(1))
        raise RuntimeError
    with warehouse.update() as draft:
        draft.replace("numbers", spark.range(5), F.lit(date(2025, 3, 1)))
    assert warehouse.unused_folders(kept_publications=2) == failed_draft.folders(
        "others"
    )
    assert warehouse.unused_folders(
        kept_publications=1
    ) == superseded_dirs + failed_draft.folders("others")


def test_replace_supports_empty_table(spark, warehouse):
    with warehouse.update() as draft:
        stored_df = draft.replace(
            "sales", make_df(spark, "sold date", []), F.col("sold")
        )
    assert (stored_df.columns, stored_df.collect()) == (["sold"], [])


def test_scratch_files_are_written_under_shared_directory(spark):
    shared_dir = Path(new_scratch_path(spark, "any")).parents[1]
    assert str(shared_dir) == spark.conf.get(
        "spark.checkpoint.dir", str(shared_dir)
    ).rstrip("/")
    materialized_df = materialize(spark.range(3), "numbers")
    assert materialized_df.count() == 3
    assert all(
        str(shared_dir).removeprefix("file:") in path
        for path in materialized_df.inputFiles()
    )


def test_scratch_scope_cleans_up_across_threads_and_keeps_result(spark, warehouse):
    with scratch_scope() as scope:
        intermediate_df = run_concurrently(
            spark, {0: lambda: materialize(spark.range(3), "step")}
        )[0]
        result_df = scope.outlive(intermediate_df, "result")
    assert not any(map(warehouse.files.exists, intermediate_df.inputFiles()))
    assert result_df.count() == 3
