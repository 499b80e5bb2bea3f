"""Prepare transactions for per-card processing: prune columns, join cities and handle skew."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from cardsentry.fraud.owners import with_city
from cardsentry.operators.copies import without_piles
from cardsentry.operators.sequences import Sequencer

# A card's operations are ordered by time, with ties in the same second broken by id as a string.
CARD_ORDER = ["transaction_date", "transaction_id"]
# Assumes no hot cards or heavily duplicated rows, so it needs no sampling scan.
UNSAMPLED_SEQUENCER = Sequencer(["card_num"], CARD_ORDER)


def build_card_sequencer(transactions: DataFrame) -> Sequencer:
    """Build a sequencer over each card's operations that slices hot cards to limit skew."""
    return Sequencer.fit(transactions, ["card_num"], CARD_ORDER)


def select_operations(
    transactions: DataFrame,
    columns: Sequence[str] = (),
    cities: DataFrame | None = None,
    sequencer: Sequencer | None = None,
) -> DataFrame:
    """Select card, time, id and `columns`, and deduplicate heavily duplicated rows.

    Other duplicates may remain. If `cities` is given, `terminal_city` is added to each row.
    Passing a `sequencer` avoids detecting the heavy duplicates again.
    """
    output_columns = list(dict.fromkeys(["card_num", *CARD_ORDER, *columns]))
    source_columns = [column for column in output_columns if column != "terminal_city"]
    if cities is not None and "terminal" not in source_columns:
        source_columns.append("terminal")
    operations = transactions.select(*source_columns)
    operations = (
        sequencer.without_piles(operations)
        if sequencer
        else without_piles(operations, "transaction_id")
    )
    if cities is None:
        return operations
    return with_city(operations, cities).select(
        *dict.fromkeys([*output_columns, "terminal_city"])
    )


def with_previous_operations(
    transactions: DataFrame,
    columns: Sequence[str],
    cities: DataFrame | None,
    sequencer: Sequencer,
    depth: int,
) -> DataFrame:
    """Deduplicate `select_operations` and add the card's previous `depth` rows as `prev1`, etc.

    `cities` is joined only once, after boundary rows are replicated between hot-card slices.
    """
    add_city = None if cities is None else partial(with_city, cities=cities)
    input_columns = [*columns, "terminal"] if add_city else columns
    operations = select_operations(transactions, input_columns, sequencer=sequencer)
    lag_columns = [
        name
        for name in operations.columns
        if name not in ("card_num", "transaction_id")
    ]
    if add_city:
        lag_columns.append("terminal_city")
    return sequencer.with_previous(
        operations, lag_columns, depth, drop_copies=True, enrich=add_city
    )
