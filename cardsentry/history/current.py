"""Current-state (SCD1) tables with one row per key, for consumers that don't need history."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, struct

from cardsentry.functions.versions import is_current
from cardsentry.history.dimensions import Dimension
from cardsentry.history.loading import Extract
from cardsentry.history.marks import read_watermark
from cardsentry.operators.picks import keep_last_per_key
from cardsentry.schemas import TIME, Table
from cardsentry.sources.warehouse import Warehouse


def get_current_versions(history_df: DataFrame, key: str) -> DataFrame:
    """Return the latest current version per `key`, breaking ties by greatest column values."""
    current_df = history_df.where(is_current()).drop("effective_to", "deleted_flg")
    return keep_last_per_key(current_df, [key], ["effective_from"])


def get_current_table(dimension: Dimension) -> Table:
    """Return the current-state table definition. `action` is each row's latest merge outcome."""
    column_types = {
        c: dimension.history.types[c] for c in (dimension.key, *dimension.attributes)
    }
    return Table(
        f"{dimension.name}_current",
        column_types | {"changed_at": TIME, "action": "string"},
    )


def upsert_extract(target_df: DataFrame, extract: Extract) -> DataFrame:
    """Return `target_df` with the extract upserted and keys missing from the source removed."""
    key = extract.dimension.key
    attributes_struct = struct(*extract.dimension.attributes)
    existing_df = target_df.join(extract.keys, key, "left_semi").select(
        key, attributes_struct.alias("old"), "changed_at"
    )
    updates_df = extract.latest.select(key, attributes_struct.alias("new"), "update_dt")
    action_sql = "CASE WHEN old IS NULL THEN 'inserted' WHEN new <> old THEN 'updated' ELSE 'kept' END"
    return (
        existing_df.join(updates_df, key, "full")
        .withColumn("action", expr(action_sql))
        .withColumn("values", expr("IF(action = 'kept', old, new)"))
        .withColumn("changed_at", expr("IF(action = 'kept', changed_at, update_dt)"))
        .select(key, "values.*", "changed_at", "action")
    )


def refresh_current_table(
    warehouse: Warehouse, dimension: Dimension, source_df: DataFrame
) -> DataFrame:
    """Merge source changes into the stored current-state table and return it.

    A missing table is initialised from the history. The refresh reads the history's watermark
    without advancing it, so run it before each history load.
    """
    table = get_current_table(dimension)
    if not warehouse.holds(table):
        current_df = get_current_versions(
            warehouse.read(dimension.history), dimension.key
        )
        warehouse.replace(
            table,
            current_df.selectExpr(
                "*", "effective_from AS changed_at", "'kept' AS action"
            ),
        )
    extract = Extract.since(
        dimension, source_df, read_watermark(warehouse, dimension.mark)
    )
    return warehouse.replace(table, upsert_extract(warehouse.read(table), extract))
