"""Warehouse writes must be atomic, and source readers must honor the caller's configuration."""

from datetime import date
from pathlib import Path
from unittest.mock import Mock

import pytest

from cardsentry.schemas import SRC_CARDS, Table
from cardsentry.session import new_scratch_folder
from cardsentry.sources.tables import CatalogSchema, Database, TableFolder
from cardsentry.sources.warehouse import Warehouse
from tests.support.builders import write_tree, write_rows
from tests.support.compare import to_tuples

NOTES = Table("notes", {"day": "date", "note": "string"}, day_column="day")


def day(day_of_month):
    return date(2024, 2, day_of_month)


def notes(spark, *labels):
    """Build a notes DataFrame from labels that end in their day of the month, such as `a2`."""
    values = ", ".join(f"(DATE '{day(int(label[1:]))}', '{label}')" for label in labels)
    return spark.sql(f"SELECT * FROM VALUES {values} AS t(day, note)")


def stored(warehouse):
    return sorted(note for _, note in to_tuples(warehouse.read(NOTES)))


@pytest.fixture
def warehouse(spark, tmp_path):
    initial = TableFolder(spark, str(tmp_path / "initial"))
    notes(spark, "i1", "i2", "i3").write.parquet(initial.path(NOTES))
    return Warehouse(spark, str(tmp_path / "ware house"), initial)


def test_missing_table_reads_as_empty_with_its_schema(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    assert not warehouse.holds(NOTES)
    assert warehouse.read(NOTES).dtypes == list(NOTES.types.items())
    assert stored(warehouse) == []
    warehouse.replace(NOTES, NOTES.empty(spark))
    assert warehouse.holds(NOTES)
    assert stored(warehouse) == []


def test_appends_and_partition_overwrites_apply_on_top_of_initial_rows(
    spark, warehouse
):
    warehouse.append(NOTES, notes(spark, "a2", "a3", "a4"))
    warehouse.append(NOTES, NOTES.empty(spark))
    assert stored(warehouse) == ["a2", "a3", "a4", "i1", "i2", "i3"]

    warehouse.replace_days(NOTES, notes(spark, "b2"), day(2), day(3))
    warehouse.append(NOTES, notes(spark, "c3"))
    assert stored(warehouse) == ["a4", "b2", "c3", "i1"]

    warehouse.compact(NOTES)
    assert stored(warehouse) == ["a4", "b2", "c3", "i1"]
    assert all("_all_" in path for path in warehouse.read(NOTES).inputFiles())
    assert warehouse.initial.read(NOTES).count() == 3


def test_failed_write_is_not_visible_and_can_be_retried(spark, warehouse):
    failing_df = warehouse.read(NOTES).where("assert_true(note <> 'i3') IS NULL")
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        warehouse.replace(NOTES, failing_df, token="run")
    assert stored(warehouse) == ["i1", "i2", "i3"]
    warehouse.replace(NOTES, notes(spark, "a1"), token="run")
    assert stored(warehouse) == ["a1"]


def test_files_without_a_success_marker_are_ignored(spark, warehouse):
    no_marker_options = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
    writer = notes(spark, "a1").write.options(**no_marker_options)
    writer.partitionBy("day").parquet(f"{warehouse.root}/notes/write=000001_all_run")
    assert stored(warehouse) == ["i1", "i2", "i3"]
    assert warehouse.written(NOTES, "run") is None


def test_token_makes_writes_idempotent(spark, warehouse):
    warehouse.append(NOTES, notes(spark, "a1"), token="batch-1")
    retry_result = warehouse.append(NOTES, notes(spark, "b1"), token="batch-1")
    assert to_tuples(retry_result) == [(day(1), "a1")]
    assert stored(warehouse) == ["a1", "i1", "i2", "i3"]
    with pytest.raises(ValueError, match="token"):
        warehouse.append(NOTES, retry_result, token="../elsewhere")


def test_compacting_appends_bounds_file_count_and_preserves_tokens(warehouse):
    table_dir = Path(warehouse.root, "notes")
    max_files = 0
    for n in range(200):
        # Write the files directly, which is much faster than running a Spark job per append.
        folder = (
            table_dir / f"write={len(list(table_dir.glob('*'))) + 1:06d}_none_batch-{n}"
        )
        file = folder / "day=2024-02-01/part.parquet"
        write_rows(file, Table("notes", {"note": "string"}), [[f"a{n}"]])
        write_tree(folder, {"_SUCCESS": b""})
        warehouse.merge_recent_appends(NOTES)
        if n % 8 == 6:
            max_files = max(max_files, len(warehouse.read(NOTES).inputFiles()))
    assert max_files <= 20
    assert stored(warehouse) == sorted(
        [*(f"a{n}" for n in range(200)), "i1", "i2", "i3"]
    )
    assert to_tuples(warehouse.written(NOTES, "batch-7")) == [(day(1), "a7")]


def test_only_superseded_folders_of_the_same_run_are_deleted(spark, warehouse):
    warehouse.append(NOTES, notes(spark, "a1"))
    current_run = Warehouse(spark, warehouse.root, warehouse.initial)
    current_run.append(NOTES, notes(spark, "a1", "b2"))
    assert current_run.superseded(NOTES) == []
    current_run.merge_writes(NOTES)
    previous_run_dir, current_run_dir = current_run.superseded(NOTES)
    current_run.free(NOTES)
    assert Path(previous_run_dir).exists() and not Path(current_run_dir).exists()
    assert stored(current_run) == ["a1", "a1", "b2", "i1", "i2", "i3"]


def test_compaction_preserves_partition_overwrites(spark, warehouse):
    warehouse.replace_days(NOTES, notes(spark, "a2"), day(2), day(3))
    for n in range(8):
        warehouse.append(NOTES, notes(spark, "b3"))
    for compact in (warehouse.merge_recent_appends, warehouse.merge_writes):
        compact(NOTES)
        warehouse.free(NOTES)
        assert stored(warehouse) == ["a2", *["b3"] * 8, "i1"]
    assert warehouse.data_files(NOTES).count() == 3


def test_scratch_folder_uses_the_cluster_checkpoint_dir():
    session = Mock()
    session.sparkContext.master = "yarn"
    session.sparkContext.getCheckpointDir.return_value = None
    session.conf.get.return_value = "hdfs:///shared/"
    assert new_scratch_folder(session).startswith("hdfs:///shared/cardsentry-")
    assert new_scratch_folder(session) != new_scratch_folder(session)

    session.conf.get.return_value = None
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        new_scratch_folder(session)


def test_catalog_read_applies_the_declared_schema(spark):
    spark.sql(
        "SELECT 'a' AS NOTE, 0 AS other, '2024-02-01' AS day"
    ).createGlobalTempView("notes")
    assert to_tuples(CatalogSchema(spark, "global_temp").read(NOTES)) == [(day(1), "a")]


def test_jdbc_read_applies_caller_options_and_the_declared_schema(spark):
    # The reader is mocked and the JDBC URL is fake; no database is contacted.
    session = Mock()
    mock_options = session.read.format.return_value.options
    mock_options.return_value.load.return_value = spark.sql(
        "SELECT 7 AS ACCOUNT, 'c' AS CARD_NUM, DATE '2024-02-01' AS CREATE_DT, NULL AS UPDATE_DT"
    )
    options = {"dbtable": "bank.cards", "numPartitions": "4"}
    cards = Database(
        session, {"url": "jdbc:example:bank"}, {"src_cards": options}
    ).read(SRC_CARDS)

    session.read.format.assert_called_once_with("jdbc")
    assert (
        mock_options.call_args.kwargs.items()
        >= ({"url": "jdbc:example:bank"} | options).items()
    )
    assert cards.dtypes == list(SRC_CARDS.types.items())
    assert cards.first().account == "7"
