"""Tests for physical plan properties that affect performance at scale but not query results."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from cardsentry.analytics.queries import terminal_risk_ranking
from cardsentry.fraud.queries import rule_expired_passport
from cardsentry.fraud.screening import RuleEngine
from cardsentry.history.dimensions import CLIENTS
from cardsentry.operators.copies import MIN_SLICE_SETTING
from cardsentry.operators.joins import lookup
from cardsentry.schemas import TRANSACTIONS
from cardsentry.sources.tables import TableFolder
from cardsentry.sources.warehouse import Warehouse
from tests.support.compare import settings
from tests.support.messy import WATERMARK


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple"):
        df.explain(mode=mode)
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "slice_rows", ["50", "50000"], ids=["hot cards", "no hot card"]
)
def test_all_rules_share_one_transaction_shuffle(
    spark, sample_dir, plan_of, slice_rows
):
    with settings(spark, {MIN_SLICE_SETTING: slice_rows}):
        plan = plan_of(RuleEngine(TableFolder(spark, sample_dir)).alerts())
    key_pattern = r"card_num#\d+, _slice#\d+" if slice_rows == "50" else r"card_num#\d+"
    above_first_shuffle, first_shuffle = plan.split("Exchange ")[:2]
    assert re.match(rf"hashpartitioning\({key_pattern}, 8\)", first_shuffle)
    assert "SortMergeJoin" in above_first_shuffle
    assert above_first_shuffle.count("Window [") == 2
    assert above_first_shuffle.count("Sort [") == 1
    assert not re.search("Python|Cartesian|NestedLoop", plan)


def test_skew_handling_adds_no_extra_terminal_join_or_lambda(
    spark, sample_dir, plan_of
):
    with settings(spark, {MIN_SLICE_SETTING: "50"}):
        plan = plan_of(RuleEngine(TableFolder(spark, sample_dir)).alerts())
    assert "_slice#" in plan
    assert len(re.findall(r"FileScan parquet \[terminal_id#", plan)) == 1
    assert "lambdafunction" not in plan


def test_document_rule_prunes_transactions_to_three_columns(spark, sample_dir, plan_of):
    plan = plan_of(rule_expired_passport(spark, sample_dir), "formatted")
    assert (
        "struct<transaction_id:string,transaction_date:timestamp_ntz,card_num:string>"
        in plan
    )
    assert "Window" not in plan


def test_watermark_filter_is_pushed_down_to_source(spark, sample_dir, plan_of):
    changes_df = CLIENTS.changes(
        TableFolder(spark, sample_dir).read(CLIENTS.source), WATERMARK
    )
    assert "PushedFilters: [Or(GreaterThan(update_dt," in plan_of(
        changes_df, "formatted"
    )


def test_file_date_filter_prunes_partitions(spark, sample_dir, plan_of):
    warehouse = Warehouse.scratch(spark, sample_dir)
    warehouse.compact(TRANSACTIONS)
    day_df = warehouse.read(TRANSACTIONS).where("file_date = DATE '2024-02-03'")
    assert re.search(r"PartitionFilters: .*= 2024-02-03", plan_of(day_df, "formatted"))


def test_terminal_ranking_applies_partial_limit_before_shuffle(
    spark, sample_dir, plan_of
):
    assert "row_number(), 10, Partial" in plan_of(
        terminal_risk_ranking(spark, sample_dir)
    )


def test_skew_join_applies_between_aggregations_on_join_key(spark, plan_of):
    skewed_df = spark.range(0, 90_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 0, id % 1000) AS key", "xxhash64(id) AS value"
    )
    dimension_df = spark.range(1000).groupBy(col("id").alias("key")).count()
    skew_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10kb",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10kb",
    }
    with settings(spark, skew_conf):
        totals_df = (
            lookup(skewed_df, dimension_df, "key")
            .groupBy("key")
            .agg(F.max("value"), F.sum("count"))
        )
        assert len(totals_df.collect()) == 1000
    assert "SortMergeJoin(skew=true)" in plan_of(totals_df)
