"""Entry points that run the network analyses on a directory of tables."""

from pyspark.sql import DataFrame, SparkSession

from cardsentry.network import clients, usage
from cardsentry.schemas import TRANSACTIONS
from cardsentry.sources.tables import TableFolder


def linked_client_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find groups of clients transitively connected by shared passports, phones or accounts."""
    return clients.find_client_groups(TableFolder(spark, sf_dir))


def blacklist_link_distance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the graph distance from each client to the nearest blacklisted passport holder."""
    return clients.compute_blacklist_distance(TableFolder(spark, sf_dir))


def card_terminal_risk_spread(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Propagate risk from cards with confirmed fraud across the card-terminal graph."""
    return usage.propagate_risk(TableFolder(spark, sf_dir).read(TRANSACTIONS))
