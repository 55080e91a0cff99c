from nightledger.plans.links import with_city_as_of
from nightledger.plans.quality.warehouse import uses_outside_lifetime
from nightledger.sources.tables import open_tables
from tests.support.plans import NO_BROADCAST, find_plan_nodes


def test_as_of_join_does_not_sort_transactions(spark, configure, awkward):
    configure(NO_BROADCAST)
    tables = open_tables(spark, awkward)
    with_city_df = with_city_as_of(tables["fct_transactions"], tables)
    for df in (with_city_df, uses_outside_lifetime(spark, awkward)):
        assert find_plan_nodes(df, "Exchange", "trans_id")
        assert not find_plan_nodes(df, "Sort", "trans_id")
