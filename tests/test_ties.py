"""Tests for community detection, including graphs split across multiple edge blocks."""

from collections import defaultdict
from itertools import combinations

import pytest

from inkmeter.operators.graphs import find_communities
from tests.compare import assert_rows_equal, collect_rows
from tests.shuffles import shuffled

CLIQUES = [range(start, start + 20) for start in range(-100, 100, 20)]
CLIQUE_EDGES = [
    ("g", a, b, 1) for clique in CLIQUES for a, b in combinations(clique, 2)
]
CLIQUE_EDGES += [("g", clique[-1], clique[-1] + 1, 1) for clique in CLIQUES[:-1]]


@pytest.fixture
def links(spark):
    return spark.createDataFrame(
        CLIQUE_EDGES, "graph string, source long, target long, weight long"
    )


def group_by_community(labels: list[tuple]) -> set[frozenset]:
    nodes_by_label = defaultdict(set)
    for _, node, label in labels:
        nodes_by_label[label].add(int(node))
    return set(map(frozenset, nodes_by_label.values()))


def test_iterations_avoid_per_edge_shuffle_and_results_are_independent_of_block_size(
    spark, links, monkeypatch
):
    with shuffled(spark) as shuffle_metrics:
        labels = collect_rows(find_communities(links, ["graph"]))
    assert group_by_community(labels) == set(map(frozenset, CLIQUES))
    assert 0 < shuffle_metrics["rows"] < 2 * len(CLIQUE_EDGES)

    monkeypatch.setattr("inkmeter.operators.ties.LINKS_PER_BLOCK", 300)
    assert_rows_equal(find_communities(links, ["graph"]), labels)


def test_edges_are_undirected(spark):
    single_edge_df = spark.sql(
        "SELECT 'g' AS graph, 1L AS source, 2L AS target, 1L AS weight"
    )
    assert group_by_community(
        collect_rows(find_communities(single_edge_df, ["graph"]))
    ) == {frozenset([1, 2])}


def test_supports_string_node_ids(links):
    string_edges_df = links.selectExpr(
        "graph", "string(source) AS source", "string(target) AS target", "weight"
    )
    assert group_by_community(
        collect_rows(find_communities(string_edges_df, ["graph"]))
    ) == set(map(frozenset, CLIQUES))
