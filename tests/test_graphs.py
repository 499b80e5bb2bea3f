"""Tests for graph algorithms on chains, hubs and random edges, split across many small partitions."""

from collections import defaultdict
from itertools import pairwise
from random import Random
from unittest.mock import patch

import pytest

from cardsentry.operators import graphs
from cardsentry.operators.graphs import connected_components, find_nearest_sources
from tests.support.compare import assert_rows_equal, settings

SMALL_PARTITIONS_CONF = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1b",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4kb",
}


def search(edges, sources):
    """Run a BFS from each source and return (node, hops, nearest source) for every reachable node."""
    neighbours, nearest = defaultdict(set), {}
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    for source in sorted(sources):
        frontier, hops = {source}, 0
        while frontier := {
            node for node in frontier if node not in nearest or hops < nearest[node][0]
        }:
            nearest.update(dict.fromkeys(frontier, (hops, source)))
            frontier, hops = {
                neighbour for node in frontier for neighbour in neighbours[node]
            }, hops + 1
    return [(node, *hops_and_source) for node, hops_and_source in nearest.items()]


@pytest.fixture(scope="module")
def links():
    rng = Random(2)
    ordered = [f"ordered {n:04}" for n in range(1000)]
    shuffled = [f"shuffled {n}" for n in rng.sample(range(1000), 1000)]
    hub_edges = [("the hub", f"spoke {n}") for n in range(1500)]
    names = [f"{letter}{n}" for letter in "aЯ😀\uffee" for n in range(150)]
    random_edges = [(rng.choice(names), rng.choice(names)) for _ in range(330)]
    return [
        *pairwise(ordered),
        *pairwise(shuffled),
        *hub_edges,
        *random_edges,
        ("loop", "loop"),
    ]


def create_graph_dfs(spark, edges, sources=()):
    sources_df = spark.createDataFrame([(node,) for node in sources], "node string")
    return spark.createDataFrame(edges, "src string, dst string"), sources_df


def test_components_are_labelled_by_min_node(spark, links):
    expected = {}
    for node in sorted({node for edge in links for node in edge}):
        if node not in expected:
            expected.update({member: node for member, _, _ in search(links, [node])})
    with settings(spark, SMALL_PARTITIONS_CONF):
        assert_rows_equal(
            connected_components(create_graph_dfs(spark, links)[0]),
            list(expected.items()),
        )


def test_nearest_source_search_fully_traverses_long_chains(spark, links):
    sources = [
        "ordered 0100",
        "ordered 0000",
        "shuffled 5",
        "spoke 9",
        "spoke 10",
        "Я3",
        "alone",
    ]
    assert_rows_equal(
        find_nearest_sources(*create_graph_dfs(spark, links, sources)),
        search(links, sources),
    )


def test_search_across_partitions_converges_in_far_fewer_iterations_than_hops(
    spark, links
):
    sources = ["ordered 0000", "shuffled 5", "spoke 9", "spoke 10", "Я3", "a7", "alone"]
    search_patch = patch.object(graphs, "_search_parts", wraps=graphs._search_parts)
    with settings(spark, SMALL_PARTITIONS_CONF), search_patch as search_spy:
        assert_rows_equal(
            find_nearest_sources(*create_graph_dfs(spark, links, sources)),
            search(links, sources),
        )
    edges_df = search_spy.call_args.args[0]
    for prefix in ("ordered", "shuffled", "the hub"):
        assert (
            edges_df.where(edges_df.src.startswith(prefix))
            .select("part")
            .distinct()
            .count()
            > 1
        )
    assert search_spy.call_count <= 25
