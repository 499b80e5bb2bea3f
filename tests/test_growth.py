"""Scalability tests: a job's cost must scale with the rows relevant to it. All data is synthetic."""

import pytest
from pyspark.sql.functions import spark_partition_id

from cardsentry import schemas
from cardsentry.analytics import queries as analytics
from cardsentry.fraud import queries as fraud
from cardsentry.operators.copies import count_copies
from cardsentry.operators.joins import apply_bloom_filter
from cardsentry.plans.upkeep import compact_warehouse
from cardsentry.session import TASK_ROWS_SETTING
from cardsentry.sources.warehouse import Warehouse
from cardsentry.streaming.loads import TransactionFiles
from cardsentry.streaming.queries import stream_card_sessions
from tests.support.builders import (
    ALWAYS_VALID,
    HEADER,
    holders,
    write_tree,
    make_transaction,
    write_tables,
)
from tests.support.compare import (
    LARGE_DATA_SETTINGS,
    assert_rows_equal,
    settings,
    to_tuples,
)
from tests.support.scans import count_shuffled_rows


@pytest.fixture(autouse=True)
def without_automatic_broadcasts(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


def make_transaction_file(ids, amount=1):
    return "\n".join(
        [HEADER, *(f"{n};2024-03-01 10:00:00;{amount};;;;" for n in ids)]
    ).encode()


def test_undersized_bloom_filter_has_no_false_negatives_or_duplicates(
    spark, monkeypatch
):
    monkeypatch.setattr("cardsentry.operators.joins._FILTER_WORDS", 8)
    df = spark.range(2000)
    filtered_df = apply_bloom_filter(df, df.where("id % 20 = 0"), "id")
    assert_rows_equal(
        filtered_df.where("id % 20 = 0"), [(n,) for n in range(0, 2000, 20)]
    )
    assert 100 < filtered_df.count() < 500


def test_small_file_load_does_not_shuffle_fact_table_or_earlier_lines(spark, tmp_path):
    existing_rows = [make_transaction(str(n), n) for n in range(0, 4000, 2)]
    folder = write_tables(tmp_path / "tables", {schemas.TRANSACTIONS: existing_rows})
    first_batch = {
        "b/transactions_02032024.txt": make_transaction_file(range(1, 4000, 2))
    }
    job = TransactionFiles(
        Warehouse.scratch(spark, folder), write_tree(tmp_path / "landing", first_batch)
    )
    job.drain(job.arrivals())

    second_batch = {
        "c/transactions_02032024.txt": make_transaction_file(
            ["0", "00", "1", "9999"], amount=2
        )
    }
    write_tree(job.landing_folder, second_batch)
    assert 0 < count_shuffled_rows(spark, lambda: job.drain(job.arrivals())) < 200
    assert_rows_equal(job.result().groupBy("amount").count(), [(1, 2000), (2, 2)])


def test_large_backlog_is_processed_in_few_batches(spark, empty_dir, tmp_path):
    files = {
        f"{n}/transactions_02032024.txt": make_transaction_file([n]) for n in range(11)
    }
    job = TransactionFiles(
        Warehouse.scratch(spark, empty_dir), write_tree(tmp_path, files)
    )
    query = job.start(job.backlog(files_per_batch=1), availableNow=True)
    query.awaitTermination()
    assert (query.lastProgress.batchId, job.result().count()) == (3, 11)


def test_report_evidence_avoids_join_explosion_for_passport_with_many_cards(
    spark, tmp_path
):
    flagged = [
        make_transaction(f"flagged {n}", n, card=f"card {n}") for n in range(200)
    ]
    unflagged = [
        make_transaction(f"other {n}", n, card="stranger") for n in range(10_000)
    ]
    tables = holders(["a"]) | {
        schemas.CARDS_HIST: [(row[3], "account a", *ALWAYS_VALID) for row in flagged],
        schemas.TRANSACTIONS: flagged * 2 + unflagged,
        schemas.PUBLISHED_REPORT: [
            (row[1], "passport a", None, None, "1", row[7]) for row in flagged
        ],
    }
    folder = write_tables(tmp_path, tables)
    evidence = []

    def collect_evidence():
        evidence.extend(fraud.report_evidence(spark, folder).collect())

    assert count_shuffled_rows(spark, collect_evidence) < 8000
    actual = [(row.event_dt, row.transaction_id) for row in evidence]
    assert_rows_equal(actual, [(row[1], row[0]) for row in flagged])


def test_compaction_compares_only_transactions_with_duplicate_ids(
    spark, tmp_path, monkeypatch
):
    rows = [make_transaction(str(n), n) for n in range(1000)]
    rows += [rows[0], *[make_transaction("1", 1, amount=None)] * 2]
    warehouse = Warehouse.scratch(
        spark, write_tables(tmp_path, {schemas.TRANSACTIONS: rows})
    )
    compared_row_counts = []

    def count_copies_spy(df):
        compared_row_counts.append(df.count())
        return count_copies(df)

    monkeypatch.setattr("cardsentry.plans.upkeep.count_copies", count_copies_spy)
    counts = {
        row.table_name: row[1:3] for row in compact_warehouse(warehouse).collect()
    }
    assert (counts["fact_transactions"], counts["cards_hist"]) == ((1003, 1001), (0, 0))
    assert max(compared_row_counts) < 20


def test_travel_conflicts_partition_count_scales_with_input_size(spark, tmp_path):
    terminals = ["north", "south"]
    rows = [
        make_transaction(str(n), n, card=str(n // 2), at=terminals[n % 2])
        for n in range(4000)
    ]
    folder = write_tables(tmp_path, holders([]) | {schemas.TRANSACTIONS: rows})
    with settings(spark, {TASK_ROWS_SETTING: "100"}):
        conflicts_df = analytics.travel_window_conflicts(spark, folder)
        rows_per_partition = dict(
            conflicts_df.groupBy(spark_partition_id()).count().collect()
        )
    assert sum(rows_per_partition.values()) == 2000
    assert max(rows_per_partition.values()) < 100


@pytest.mark.parametrize(
    "query",
    [
        analytics.travel_window_conflicts,
        analytics.probing_runs,
        fraud.fraud_alerts_current,
    ],
)
def test_results_are_independent_of_partition_count(spark, messy_dir, query):
    expected = to_tuples(query(spark, messy_dir))
    with settings(spark, LARGE_DATA_SETTINGS | {TASK_ROWS_SETTING: "40"}):
        assert_rows_equal(query(spark, messy_dir), expected)


def test_card_sessions_shuffle_each_transaction_three_times(spark, tmp_path):
    rows = [make_transaction(str(n), 600 * n, card=str(n % 5)) for n in range(2000)]
    folder = write_tables(tmp_path, {schemas.TRANSACTIONS: rows + rows[:9]})
    sessions = []

    def collect_sessions():
        sessions.extend(stream_card_sessions(spark, folder).collect())

    assert count_shuffled_rows(spark, collect_sessions) < 3.5 * len(rows)
    assert [session.operations for session in sessions] == [1] * len(rows)


def test_unresolved_transactions_uses_shuffled_hash_joins(spark, sample_dir, capsys):
    fraud.unresolved_transactions(spark, sample_dir).explain()
    joins = [line for line in capsys.readouterr().out.splitlines() if "Join " in line]
    for key in ("card_num", "terminal"):
        assert [
            "ShuffledHashJoin" in join for join in joins if f"_their_{key}#" in join
        ] == [True]
