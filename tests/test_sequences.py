"""Sliced windows must match plain windows for any slice boundaries and must split up hot keys."""

from datetime import timedelta
from random import Random
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, xxhash64

from cardsentry.analytics.activity import with_rolling_sums
from cardsentry.functions.versions import OPEN_END
from cardsentry.operators.copies import MIN_SLICE_SETTING, without_piles
from cardsentry.operators.intervals import merge_intervals, resolve_overlapping_versions
from cardsentry.operators.sequences import Sequencer
from tests.support.builders import START
from tests.support.compare import assert_rows_equal, settings, to_tuples

KEYS, ORDER = ["key"], ["time", "id"]


def at(second):
    return START + timedelta(seconds=second)


@pytest.fixture(scope="module")
def rows():
    rng = Random(3)
    keys = ["hot"] * 6 + ["warm", "warm", None, None, *"abcdef"]
    seconds = [*range(400), *[77] * 150, 9000]
    return [
        (
            rng.choice(keys),
            at(rng.choice(seconds)),
            str(n),
            rng.choice([None, *range(50)]),
        )
        for n in range(500)
    ]


@pytest.fixture(scope="module")
def frame(spark, rows):
    schema = "key string, time timestamp_ntz, id string, value long"
    return spark.createDataFrame(rows, schema).cache()


@pytest.fixture(
    scope="module",
    params=[(1, 511), (2, 15), (30, 511), (10_000, 511)],
    ids=["tiny", "paged", "some", "none"],
)
def sequencer(request, spark, frame):
    slice_rows, index_cuts = request.param
    conf = {MIN_SLICE_SETTING: str(slice_rows), "spark.sql.shuffle.partitions": "64"}
    with settings(spark, conf), patch(
        "cardsentry.operators.sequences._INDEX_CUTS", index_cuts
    ):
        fitted = Sequencer.fit(frame, KEYS, ORDER)
    assert (fitted.cuts is None) == (slice_rows == 10_000)
    return fitted


def get_preceding_and_following(rows, row):
    """Return the rows with the same key before and after `row`, each ordered nearest first."""
    key_rows = sorted(
        (other for other in rows if other[0] == row[0]), key=lambda other: other[1:3]
    )
    index = key_rows.index(row)
    return key_rows[:index][::-1], key_rows[index + 1 :]


def ids(rows, count):
    return ([row[2] for row in rows] + [None] * count)[:count]


def test_with_previous_drops_duplicates(sequencer, frame, rows):
    input_df = frame.union(frame.where("value < 20"))
    result = sequencer.with_previous(input_df, ["id"], depth=3, drop_copies=True)
    expected = [
        (row[2], *ids(get_preceding_and_following(rows, row)[0], 3)) for row in rows
    ]
    assert_rows_equal(
        result.selectExpr("id", "prev1.id a", "prev2.id b", "prev3.id c"), expected
    )


def test_chained_window_operations_span_empty_slices(sequencer, frame, rows):
    filtered_rows = [row for row in rows if row[3] is not None and row[3] < 8]
    result = sequencer.with_previous(frame.where("value < 8"), ["id"], depth=2)
    result = sequencer.with_earlier_max(
        sequencer.with_next(result, ["id"]), "best", col("value")
    )
    expected = []
    for row in filtered_rows:
        preceding, following = get_preceding_and_following(filtered_rows, row)
        preceding_max = max((other[3] for other in preceding), default=None)
        expected.append(
            (row[2], ids(preceding, 2)[1], *ids(following, 1), preceding_max)
        )
    assert_rows_equal(
        result.selectExpr("id", "prev2.id a", "next.id b", "best"), expected
    )


def test_rolling_sums_include_all_rows_in_the_same_second(sequencer, frame, rows):
    sum_specs = {"short": (col("value"), 5), "long": (lit(1), 120)}
    result = with_rolling_sums(
        frame.union(frame.where("value < 9")), sequencer, sum_specs
    )
    expected = []
    for row in rows:
        preceding, following = get_preceding_and_following(rows, row)
        key_rows = [*preceding, row, *following]
        ages = [
            ((row[1] - other[1]).total_seconds(), other[3] or 0) for other in key_rows
        ]
        short_sum = sum(value for age, value in ages if 0 <= age < 5)
        gap_s = int(ages[0][0]) if preceding else None
        expected.append(
            (row[2], gap_s, short_sum, sum(0 <= age < 120 for age, _ in ages))
        )
    assert_rows_equal(result.select("id", "gap_s", "short", "long"), expected)


def test_sliced_join_matches_plain_join(spark, sequencer, frame):
    label_rows = [("hot", 1), ("hot", 2), ("a", 3), (None, 4)]
    labels = spark.createDataFrame(label_rows, "key string, n int")
    joined = sequencer.join(sequencer.with_previous(frame, ["id"]), labels)
    assert_rows_equal(
        joined.select("id", "n"), frame.join(labels, "key").select("id", "n")
    )


def test_hot_key_with_identical_timestamps_is_split_across_slices(spark):
    skewed_df = spark.range(90_000).selectExpr(
        "IF(id < 30000, -1, id) AS key", "TIMESTAMP_NTZ '2024-02-10' AS time", "id"
    )
    with settings(spark, {MIN_SLICE_SETTING: "2000"}):
        sequencer = Sequencer.fit(skewed_df, KEYS, ORDER)
    row_number = F.row_number().over(sequencer.window())
    result = sequencer.with_previous(skewed_df, ["id"]).withColumn("place", row_number)
    max_rows, lag_matches = result.selectExpr(
        "max(place)", "count_if(prev1.id = id - 1)"
    ).first()
    assert max_rows < 4000
    assert lag_matches == 29_999


@pytest.mark.parametrize("count", [4, 11, 12, 13])
def test_each_boundary_starts_a_slice_regardless_of_last_page_size(spark, count):
    df = spark.range(count + 1).selectExpr(
        "0 AS key", "TIMESTAMP_NTZ '2024-02-10' AS time", "id"
    )
    small_index_patch = patch("cardsentry.operators.sequences._INDEX_CUTS", 4)
    with settings(spark, {MIN_SLICE_SETTING: "1"}), small_index_patch:
        sequencer = Sequencer.fit(df.where(f"id < {count}"), KEYS, ORDER)
    sliced = sequencer.join(df, df.select("key").distinct())
    assert_rows_equal(sliced.select("id", "_slice"), [(n, n) for n in range(count + 1)])


def test_false_positive_hot_keys_are_not_split(spark):
    df = spark.range(24_000).selectExpr(
        "IF(id < 12000, id % 60, id DIV 3) AS key",
        "TIMESTAMP_NTZ '2024-02-10' AS time",
        "id",
    )
    with settings(
        spark, {MIN_SLICE_SETTING: "40", "spark.sql.shuffle.partitions": "100"}
    ):
        sequencer = Sequencer.fit(df, KEYS, ORDER)
    hot_df = df.where(sequencer.cuts.hot.holds(xxhash64("key")))
    true_pos, false_pos = hot_df.selectExpr(
        "count_if(id < 12000)", "count_if(id >= 12000)"
    ).first()
    assert true_pos == 12_000
    assert 0 < false_pos < 12_000 / 16

    windowed = sequencer.with_earlier_max(
        sequencer.with_previous(df, ["id"]), "best", col("id")
    )
    joined = sequencer.join(windowed, df.select("key").distinct())
    lag_expr = "lag(id) OVER (PARTITION BY key ORDER BY id)"
    expected = df.selectExpr("id", f"{lag_expr} AS a", f"{lag_expr} AS best")
    assert_rows_equal(joined.selectExpr("id", "prev1.id AS a", "best"), expected)


@pytest.mark.parametrize(("copies", "left"), [(30_000, 60_000), (10, 60_010)])
def test_only_heavy_duplication_triggers_an_early_dedup_shuffle(spark, copies, left):
    df = spark.range(-copies, 60_000).selectExpr(
        "greatest(id, 0) AS key",
        "TIMESTAMP_NTZ '2024-02-10' AS time",
        "greatest(id, 0) AS id",
    )
    with settings(spark, {MIN_SLICE_SETTING: "2000"}):
        assert without_piles(df, "id").count() == left
        assert Sequencer.fit(df, KEYS, ORDER).without_piles(df).count() == left


def test_intervals_merge_across_slices(sequencer, frame, rows):
    intervals = frame.withColumn(
        "end", expr("time + make_dt_interval(0, 0, 0, int(id) % 3)")
    )
    expected = []
    for key, start, row_id, _ in sorted(rows, key=lambda row: (str(row[0]), row[1])):
        end = start + timedelta(seconds=int(row_id) % 3)
        if (
            expected
            and expected[-1][0] == key
            and start - expected[-1][2] <= timedelta(seconds=4)
        ):
            expected[-1][2:] = max(expected[-1][2], end), expected[-1][3] + 1
        else:
            expected.append([key, start, end, 1])
    assert_rows_equal(
        merge_intervals(intervals, sequencer, "end", 4, F.count("*")), expected
    )


def test_overlaps_resolve_to_the_latest_valid_version_at_every_second(spark):
    rng = Random(5)
    versions = [("a", "base", at(-1000), OPEN_END)]
    for _ in range(60):
        start = rng.randrange(300)
        end = start + rng.choice([-3, 0, 1, 7, 16, 90])
        versions.append(
            (rng.choice("aabc"), rng.choice([*"xyz", None]), at(start), at(end))
        )
    schema = "key string, city string, effective_from timestamp_ntz, effective_to timestamp_ntz"
    with settings(spark, {MIN_SLICE_SETTING: "5"}):
        periods = to_tuples(
            resolve_overlapping_versions(
                spark.createDataFrame(versions, schema), "key", "city"
            )
        )

    for key in "abc":
        for time in [*map(at, range(-2, 400)), OPEN_END]:
            valid = [v for v in versions if v[0] == key and v[2] <= time <= v[3]]
            latest = sorted(valid, key=lambda version: (version[2], version[1] or ""))[
                -1:
            ]
            actual = [p[1] for p in periods if p[0] == key and p[2] <= time <= p[3]]
            assert actual == [version[1] for version in latest]
