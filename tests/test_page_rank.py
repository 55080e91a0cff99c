import pytest

from nightledger.operators.graphs import page_rank
from nightledger.storage.scratch import materialize
from tests.support.plans import NO_BROADCAST, find_plan_nodes
from tests.support.tables import make_df

# The weights are large enough for the edges of "a" and "x" to be split into buckets.
EDGES = [("a", "x", 90_000), ("a", "y", 10_000), ("b", "x", 10_000), ("apart", "z", 1)]


def run_page_rank(spark, iterations):
    edges_df = make_df(spark, "left string, right string, weight bigint", EDGES)
    seeds_df = make_df(
        spark, "node string, base double", [("a", 1.0), ("b", 0.0), ("apart", 0.0)]
    )
    return page_rank.personalised_page_rank(edges_df, seeds_df, iterations, 0.5)


def test_hub_nodes_propagate_their_full_score(spark):
    left_scores, right_scores = (
        dict(scores_df.collect()) for scores_df in run_page_rank(spark, 2)
    )
    assert left_scores == pytest.approx({"a": 0.7275, "b": 0.0225, "apart": 0})
    assert right_scores == pytest.approx({"x": 0.225, "y": 0.025, "z": 0})


def test_additional_iterations_do_not_reshuffle_edges(spark, configure, monkeypatch):
    configure(NO_BROADCAST)

    def count_join_shuffles(iterations):
        exchanges = []

        def materialize_spy(df, label):
            exchanges.extend(find_plan_nodes(df, "Exchange", "target", "weight|share"))
            return materialize(df, label)

        monkeypatch.setattr(page_rank, "materialize", materialize_spy)
        run_page_rank(spark, iterations)
        return sum("ENSURE_REQUIREMENTS" in exchange for exchange in exchanges)

    assert count_join_shuffles(5) == count_join_shuffles(2)
