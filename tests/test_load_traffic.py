from nightledger.model import CLIENTS
from nightledger.operators import scd2
from nightledger.sources.operational import ExportedSource
from nightledger.sources.tables import open_tables
from tests.support.calendar import SAMPLE_RUN_TIME, SAMPLE_WATERMARK
from tests.support.plans import find_plan_nodes


def test_small_change_set_is_broadcast_without_shuffling_history(
    spark, configure, awkward
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "50k"})
    tables = open_tables(spark, awkward)
    source = ExportedSource(tables)
    history_df = tables[CLIENTS.history]
    changes_df = source.changes(CLIENTS, SAMPLE_WATERMARK)
    deleted_keys_df = scd2.find_deleted_keys(history_df, source.keys(CLIENTS), CLIENTS)
    # Filter a few keys from a large range so that size estimates cannot tell the result is small.
    extra_keys_df = (
        spark.range(1_000_000).filter("id % 500000 = 0").selectExpr("string(id)")
    )
    deleted_keys_df = deleted_keys_df.union(extra_keys_df)
    updated_df = scd2.apply_changes(
        history_df, changes_df, deleted_keys_df, CLIENTS, SAMPLE_RUN_TIME
    )
    assert not find_plan_nodes(updated_df, "Exchange", "phone", "effective_from")
    assert find_plan_nodes(updated_df, "BroadcastExchange", "change_ts")
