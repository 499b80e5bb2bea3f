"""Risk propagation over the bipartite graph of cards and the terminals where they are used."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, lit, split

from cardsentry.operators.graphs import personalized_pagerank


def _encode_node_id(node_type: str, value_col: str) -> Column:
    return concat(lit(f"{node_type}:"), value_col)


def propagate_risk(
    transactions: DataFrame, iterations: int = 10, damping: float = 0.85
) -> DataFrame:
    """Score cards and terminals with personalized PageRank seeded by cards with confirmed fraud.

    The risk scores sum to the number of seed cards.
    """
    card_transactions = transactions.where("card_num IS NOT NULL")
    card = _encode_node_id("card", "card_num")
    terminal = _encode_node_id("terminal", "terminal")
    edges = card_transactions.where("terminal IS NOT NULL").select(
        card.alias("src"), terminal.alias("dst")
    )
    fraud_cards = card_transactions.where("confirmed_fraud").select(card.alias("node"))
    id_parts = split("node", ":", 2)
    return personalized_pagerank(
        edges.distinct(), fraud_cards.distinct(), iterations, damping
    ).select(
        id_parts[0].alias("node_type"),
        id_parts[1].alias("node_id"),
        "links",
        col("weight").alias("risk"),
    )
