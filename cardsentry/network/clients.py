"""Detect rings of clients that share a passport, phone or account in any historical version.

The graph is bipartite: clients connect to shared attributes rather than to each other, so an office
phone with a million users produces a million edges instead of a million squared.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    lit,
    substr,
)

from cardsentry.fraud.owners import select_owner_columns, with_blacklist_entry
from cardsentry.operators.graphs import connected_components, find_nearest_sources
from cardsentry.operators.joins import lookup
from cardsentry.schemas import ACCOUNTS_HIST, CLIENTS_HIST
from cardsentry.session import materialize
from cardsentry.sources.tables import TableSource

# A node ID is a one-digit type prefix followed by the value. Clients sort first, so the minimum
# node ID in a component is always a client.
_CLIENT = "0"
_PASSPORT = "1"
_PHONE = "2"
_ACCOUNT = "3"


def _encode_node_id(node_type: str, value_col: str) -> Column:
    return concat(lit(node_type), value_col)


def _decode_node_value(node_col: str) -> Column:
    return substr(node_col, lit(2))


def _build_client_nodes(tables: TableSource) -> DataFrame:
    """Return one `node` per client, with `is_listed` set if any of its passports is blacklisted."""
    versions = with_blacklist_entry(
        select_owner_columns(tables.read(CLIENTS_HIST)), tables
    )
    by_client = versions.groupBy(_encode_node_id(_CLIENT, "client").alias("node"))
    return by_client.agg(bool_or(col("first_entry").isNotNull()).alias("is_listed"))


def build_shared_attribute_edges(tables: TableSource) -> DataFrame:
    """Build edges from each client to the passports, phones and accounts it shares with others."""
    clients = tables.read(CLIENTS_HIST).withColumnRenamed("client_id", "client")
    client_ids = clients.select("client").distinct()
    accounts = lookup(tables.read(ACCOUNTS_HIST), client_ids, "client", "left_semi")

    src = _encode_node_id(_CLIENT, "client").alias("src")
    attribute_node = explode(
        array(
            _encode_node_id(_PASSPORT, "passport_num"), _encode_node_id(_PHONE, "phone")
        )
    )
    edges = (
        clients.select(src, attribute_node.alias("dst"))
        .union(accounts.select(src, _encode_node_id(_ACCOUNT, "account")))
        .where("dst IS NOT NULL")
        .distinct()
    )
    return lookup(
        edges, edges.groupBy("dst").count().where("count > 1"), "dst", "left_semi"
    )


def find_client_groups(tables: TableSource) -> DataFrame:
    """Return each client's group ID (minimum client ID), group size and blacklisted count."""
    components = materialize(connected_components(build_shared_attribute_edges(tables)))
    members = lookup(
        _build_client_nodes(tables), components, "node", "left"
    ).withColumn("component", coalesce("component", "node"))
    group_stats = members.groupBy("component").agg(
        count("*").alias("group_size"),
        count_if("is_listed").alias("blacklisted_members"),
    )
    return lookup(members, group_stats, "component").select(
        _decode_node_value("node").alias("client_id"),
        _decode_node_value("component").alias("group_id"),
        "group_size",
        "blacklisted_members",
    )


def compute_blacklist_distance(tables: TableSource) -> DataFrame:
    """Return each client's nearest blacklisted passport holder and distance, where reachable."""
    blacklisted_nodes = _build_client_nodes(tables).where("is_listed").select("node")
    distances = find_nearest_sources(
        build_shared_attribute_edges(tables), blacklisted_nodes
    )
    # Clients connect through a shared attribute node, so each client-to-client step is two hops.
    return distances.where(col("node").startswith(_CLIENT)).select(
        _decode_node_value("node").alias("client_id"),
        (col("hops") / 2).cast("int").alias("distance"),
        _decode_node_value("source").alias("nearest_listed"),
    )
