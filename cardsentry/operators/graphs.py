"""Algorithms for undirected graphs with string node IDs.

A graph is a DataFrame of edges (`src`, `dst`), each listed once in either direction. Both long
chains and high-degree nodes are expected. Intermediate results are materialized to shared storage
to keep query plans short and to survive executor loss.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    spark_partition_id,
    stack,
)

from cardsentry.operators.joins import lookup
from cardsentry.operators.picks import keep_first_per_key
from cardsentry.session import materialize

# PageRank iterations within one query plan reuse a single shuffle of the edges.
_STEPS_PER_PLAN = 5


def symmetrize_edges(links: DataFrame) -> DataFrame:
    """Return each edge in both directions."""
    return links.select(stack(lit(2), "src", "dst", "dst", "src").alias("src", "dst"))


def connected_components(links: DataFrame) -> DataFrame:
    """Label each `node` in `links` with its `component`, identified by the minimum node ID.

    In each pass, every task finds the local components of its edges and labels each with its
    minimum node ID. Local components that share a node are then connected, and this contracted
    graph is solved recursively. Even on a chain, the distance covered doubles with each pass.
    Rebalancing keeps partitions near Spark's advisory partition size and splits a high-degree
    node's edges across tasks.
    """
    return _build_component_hierarchy(links).select(
        "node", col("pieces")[0].alias("component")
    )


def _build_component_hierarchy(links: DataFrame) -> DataFrame:
    """Return each `node` with `pieces`: its component, then successively smaller subcomponents."""
    balanced_edges = symmetrize_edges(links).hint("rebalance", "src")
    local_components = balanced_edges.mapInArrow(
        _find_local_components, "node string, piece string"
    )
    # A node has at most one local component per task, so these sets are bounded at any degree.
    aggregates = F.min("piece").alias("home"), collect_set("piece").alias("own")
    assignments = materialize(local_components.groupBy("node").agg(*aggregates))
    contracted_edges = assignments.selectExpr(
        "explode(array_remove(own, home)) AS src", "home AS dst"
    )
    if contracted_edges.isEmpty():
        return assignments.select("node", array("home").alias("pieces"))

    parent_hierarchy = _build_component_hierarchy(contracted_edges).withColumnRenamed(
        "node", "home"
    )
    component_path = coalesce(array_append("pieces", col("home")), array("home"))
    return lookup(assignments, parent_hierarchy, "home", "left").select(
        "node", component_path.alias("pieces")
    )


def _find_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if not (batches := list(batches)):
        return
    endpoints = pa.Table.from_batches(batches).columns
    nodes = pa.chunked_array(endpoints[0].chunks + endpoints[1].chunks).unique().sort()
    src_idx, dst_idx = (pc.index_in(column, nodes).to_numpy() for column in endpoints)

    parents = np.arange(len(nodes))
    while not np.array_equal(
        src_roots := parents[src_idx], dst_roots := parents[dst_idx]
    ):
        np.minimum.at(
            parents, np.maximum(src_roots, dst_roots), np.minimum(src_roots, dst_roots)
        )
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents = grandparents
    yield pa.record_batch([nodes, nodes.take(parents)], names=["node", "piece"])


def find_nearest_sources(links: DataFrame, sources: DataFrame) -> DataFrame:
    """Find the nearest `source` and its distance in `hops` for each node reachable from `sources`.

    `sources` must contain distinct `node` values. Ties go to the minimum source ID.

    Edges are range-partitioned by component hierarchy, so neighbours tend to be co-located and a
    high-degree node may span many partitions. In each superstep, every partition with pending
    updates searches its edges to full depth, then partitions exchange improved distances for
    boundary nodes. The number of supersteps therefore depends on how often a path crosses
    partitions, not on its hop count.
    """
    range_cols = "pieces", "src", "dst"
    links = materialize(links.select("src", "dst"))
    labelled_edges = materialize(
        lookup(links, _build_component_hierarchy(links).toDF("src", "pieces"), "src")
    )
    partition_id = spark_partition_id().alias("part")
    partitioned_edges = materialize(
        labelled_edges.repartitionByRange(*range_cols).select(
            partition_id, "src", "dst"
        )
    )
    partition_nodes = partitioned_edges.select(
        "part", explode(array("src", "dst")).alias("node")
    ).distinct()
    shared_nodes = partition_nodes.groupBy("node").count().where("count > 1")
    boundary_nodes = materialize(
        lookup(partition_nodes, shared_nodes, "node", "left_semi")
    )

    best_paths = materialize(
        sources.selectExpr("node", "0 AS hops", "node AS source", "-1 AS part")
    )
    results = [best_paths]
    frontier = lookup(partition_nodes, best_paths.drop("part"), "node")
    while not (frontier := materialize(frontier)).isEmpty():
        results.append(materialize(_search_parts(partitioned_edges, frontier)))
        # Existing paths get partition ID -1, so they win ties against rediscovered paths.
        candidates = lookup(results[-1], boundary_nodes, ["node", "part"], "left_semi")
        candidates = best_paths.withColumn("part", lit(-1)).unionByName(candidates)
        best_paths = materialize(
            keep_first_per_key(candidates, ["node"], ["hops", "source", "part"])
        )
        improved_paths = best_paths.where("part >= 0").withColumnRenamed(
            "part", "finder"
        )
        frontier = (
            lookup(boundary_nodes, improved_paths, "node")
            .where("part <> finder")
            .drop("finder")
        )
    all_paths = reduce(DataFrame.unionByName, results).drop("part")
    return keep_first_per_key(all_paths, ["node"], ["hops", "source"])


def _search_parts(parts: DataFrame, news: DataFrame) -> DataFrame:
    """Propagate `hops` and `source` from the frontier nodes in `news` within their partitions."""
    active_edges = lookup(parts, news.select("part").distinct(), "part", "left_semi")
    search_input = active_edges.unionByName(
        news.withColumnRenamed("node", "src"), allowMissingColumns=True
    )
    schema = "node string, hops int, source string, part int"
    return search_input.groupBy("part").applyInArrow(_search_partition, schema)


def _search_partition(rows: pa.Table) -> pa.Table:
    edges = rows.filter(rows["hops"].is_null())
    updates = rows.filter(rows["hops"].is_valid())
    endpoints = pa.chunked_array(edges["src"].chunks + edges["dst"].chunks)
    nodes = endpoints.unique()
    sources = updates["source"].unique().sort()
    endpoint_idx = pc.index_in(endpoints, nodes).to_numpy()
    neighbours = np.roll(endpoint_idx, len(edges))[np.argsort(endpoint_idx)]
    offsets = np.append(0, np.bincount(endpoint_idx).cumsum())
    adjacency = pa.LargeListArray.from_arrays(offsets, neighbours)

    # Pack (hops, source) into one sortable integer cost, so each hop adds the number of sources.
    hop_cost = len(sources)
    unreached_cost = np.iinfo(np.int64).max
    costs = np.full(len(nodes), unreached_cost)
    frontier = pc.index_in(updates["src"], nodes).to_numpy()
    costs[frontier] = updates["hops"].to_numpy().astype(np.int64) * hop_cost
    costs[frontier] += pc.index_in(updates["source"], sources).to_numpy()
    while len(frontier):
        neighbour_lists = adjacency.take(frontier)
        neighbour_idx = neighbour_lists.flatten().to_numpy()
        candidate_costs = np.repeat(
            costs[frontier] + hop_cost, neighbour_lists.value_lengths().to_numpy()
        )
        frontier = np.unique(neighbour_idx[candidate_costs < costs[neighbour_idx]])
        np.minimum.at(costs, neighbour_idx, candidate_costs)

    reached_idx = np.flatnonzero(costs < unreached_cost)
    hops, source_idx = np.divmod(costs[reached_idx], hop_cost)
    partition_ids = pa.repeat(rows["part"][0], len(reached_idx))
    columns = [
        nodes.take(reached_idx),
        hops.astype(np.int32),
        sources.take(source_idx),
        partition_ids,
    ]
    return pa.table(columns, ["node", "hops", "source", "part"])


def personalized_pagerank(
    links: DataFrame, seeds: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Run personalized PageRank, starting with a weight of 1 on each `node` in `seeds`.

    Both `links` and `seeds` must be deduplicated. In each iteration, every node splits a `damping`
    fraction of its weight evenly among its neighbours, and every seed gains `1 - damping`.
    Returns each `node` that has an edge, with its degree (`links`) and final `weight`.
    """
    directed_edges = symmetrize_edges(materialize(links)).where(
        "src IS NOT NULL AND dst IS NOT NULL"
    )
    seeds = materialize(seeds)

    def sum_contributions(edge_contribs: DataFrame, seed_weight: float) -> DataFrame:
        all_contribs = edge_contribs.selectExpr(
            "dst AS node", "1 AS links", "share"
        ).union(seeds.select("node", lit(0), lit(seed_weight)))
        totals = (
            all_contribs.groupBy("node")
            .sum("links", "share")
            .toDF("node", "links", "weight")
        )
        return totals.where("links > 0")

    ranks = sum_contributions(directed_edges.withColumn("share", lit(0.0)), 1.0)
    contribution = (damping * col("weight") / col("links")).alias("share")
    for iteration in range(iterations):
        if iteration and iteration % _STEPS_PER_PLAN == 0:
            ranks = materialize(ranks)
        contribs = ranks.select(col("node").alias("src"), contribution)
        ranks = sum_contributions(lookup(directed_edges, contribs, "src"), 1 - damping)
    return ranks
