import re

from nightledger.definitions import build_job_sql
from nightledger.plans.fraud.patterns import other_city_within_hour
from nightledger.sources.tables import open_tables
from tests.support.plans import find_plan_nodes
from tests.support.tables import assert_matches_sql


def test_other_city_within_hour_scales_partitions_with_transaction_count(
    spark, awkward
):
    transaction_count = open_tables(spark, awkward)["fct_transactions"].count()
    result_df = other_city_within_hour(
        spark, awkward, uses_per_task=transaction_count // 30
    )
    (block_exchange,) = find_plan_nodes(result_df, "Exchange", "block")
    assert int(re.search(r", (\d+)\), REPARTITION_BY_NUM", block_exchange)[1]) >= 30
    assert assert_matches_sql(
        result_df, awkward, build_job_sql("other_city_within_hour")
    )
