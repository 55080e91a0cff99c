import random
from collections import Counter, defaultdict
from itertools import pairwise

import pytest

from nightledger.definitions import build_job_sql
from nightledger.operators.graphs.components import connected_components
from nightledger.operators.graphs.distances import find_nearest_sources
from nightledger.plans.networks.risk_spread import card_terminal_risk_spread
from tests.support.tables import assert_same_rows, load_duckdb, make_df


def test_long_chain_is_one_connected_component(spark):
    nodes = [f"n{number}" for number in random.Random(1).sample(range(300), 300)]
    chains = [nodes[:250], nodes[250:298], nodes[298:]]
    edges_df = make_df(
        spark,
        "node string, other string",
        [edge for chain in chains for edge in pairwise(chain)],
    )
    nodes_by_component = defaultdict(list)
    for node, component in connected_components(edges_df).collect():
        nodes_by_component[component].append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, chains)
    )


def test_finds_nearest_sources_across_long_chains_and_large_groups(spark):
    lengths = {"long": 41, "crowded": 7, "unreached": 4}
    chains = {
        name: [f"{name} {n:02d}" for n in range(size)] for name, size in lengths.items()
    }
    edges = [edge for chain in chains.values() for edge in pairwise(chain)]
    memberships = [(node, edge[0]) for edge in edges for node in edge]
    large_group = [f"bystander {n}" for n in range(200)]
    memberships += [(node, "crowd") for node in [*large_group, "crowded 04"]]
    sources = [("long 00",), ("long 40",), ("crowded 00",), ("alone",)]

    nearest_df = find_nearest_sources(
        make_df(spark, "node string, group string", memberships),
        make_df(spark, "node string", sources),
    )
    assert_same_rows(
        nearest_df,
        [(node, "long 00", n) for n, node in enumerate(chains["long"][:21])]
        + [(node, "long 40", n) for n, node in enumerate(chains["long"][:20:-1])]
        + [(node, "crowded 00", n) for n, node in enumerate(chains["crowded"])]
        + [(node, "crowded 00", 5) for node in large_group]
        + [("alone", "alone", 0)],
    )


@pytest.mark.parametrize("steps", [3, 20])
def test_risk_spread_matches_brute_force(spark, awkward, steps):
    db = load_duckdb(awkward)
    adjacency = defaultdict(Counter)
    for *_, card, _, _, _, terminal in db.sql(
        "SELECT DISTINCT * FROM fct_transactions"
    ).fetchall():
        if card is not None and terminal is not None:
            adjacency["card", card]["terminal", terminal] += 1
            adjacency["terminal", terminal]["card", card] += 1
    blacklisted_cards = db.sql(
        f"SELECT 'card', card_num FROM ({build_job_sql('holders_now')}) WHERE blacklisted"
    )
    seeds = set(blacklisted_cards.fetchall()) & set(adjacency)
    scores = base_scores = {node: (node in seeds) / len(seeds) for node in adjacency}
    for _ in range(steps):
        incoming_scores = {
            node: sum(
                scores[neighbour] * weight / adjacency[neighbour].total()
                for neighbour, weight in edges.items()
            )
            for node, edges in adjacency.items()
        }
        scores = {
            node: 0.15 * base_scores[node] + 0.85 * incoming_scores[node]
            for node in adjacency
        }

    actual = card_terminal_risk_spread(spark, awkward, steps).collect()
    assert len(actual) == len(scores)
    assert {row[:2]: row.score for row in actual} == pytest.approx(scores, rel=1e-9)
    assert sum(scores.values()) == pytest.approx(1)
