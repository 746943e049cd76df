"""Tests that chunked windows match standard Spark windows and split skewed keys evenly."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, last, lead, lit, when

from candlewick.operators.histories import Histories
from candlewick.operators.hot_groups import find_hot_groups, salted_lookup_join
from candlewick.operators.ordered_groups import (
    CHUNK,
    LAST,
    MAX,
    MIN,
    SUM,
    OrderedGroups,
)
from candlewick.operators.ranking import (
    RankIndex,
    get_lower_median,
    prefilter_top_k,
    numbered,
)
from candlewick.schemas import LONG, TEXT, make_schema
from candlewick.session import session_settings
from tests.compare import assert_same_table
from tests.market import table

KEYS, ORDER = ["key"], ["day", "id"]


def reference_window():
    return Window.partitionBy(*KEYS).orderBy(*ORDER)


@pytest.fixture(scope="module")
def rows(spark):
    rng = random.Random(1)
    keys = ["hot"] * 300 + [None] * 120 + [f"k{i % 40}" for i in range(200)]
    records = [
        {
            "key": key,
            "day": rng.choice([None, 1, 2, 2, 2, 2, 3]),
            "id": row_id,
            "value": rng.randint(-9, 9) if rng.random() < 0.1 else None,
        }
        for row_id, key in enumerate(rng.sample(keys, len(keys)))
    ]
    return table(spark, records, make_schema(key=TEXT, day=LONG, id=LONG, value=LONG))


def test_running_aggregates_match_reference_window(rows, eager_splitting):
    aggregates = {"total": SUM, "low": MIN, "high": MAX, "latest": LAST}
    input_df = rows.withColumns(dict.fromkeys(aggregates, col("value")))
    groups = OrderedGroups.of(rows, KEYS, ORDER)
    expected_df = rows.select(
        "*",
        F.sum("value").over(reference_window()).alias("total"),
        F.min("value").over(reference_window()).alias("low"),
        F.max("value").over(reference_window()).alias("high"),
        last("value", ignorenulls=True).over(reference_window()).alias("latest"),
    )
    assert groups.is_split
    assert_same_table(groups.running(input_df, aggregates), expected_df)


@pytest.mark.parametrize(("before", "after"), [(3, 0), (0, 2), (40, 25)])
def test_lag_and_lead_span_multiple_chunks(rows, eager_splitting, before, after):
    def build_columns(window):
        return {
            "back": lag("id", before).over(window),
            "ahead": lead("id", after).over(window),
        }

    histories = Histories.of(rows, OrderedGroups.of(rows, KEYS, ORDER))
    row_number = F.row_number().over(reference_window()).cast("long")
    expected_df = rows.withColumns(
        {**build_columns(reference_window()), "place": row_number}
    )
    assert_same_table(
        histories.with_neighbours(build_columns, before, after, "place"), expected_df
    )


def test_chunk_plan_is_reusable_on_different_rows(rows, eager_splitting):
    groups = OrderedGroups.of(rows.filter("day = 2"), KEYS, ORDER)
    other_df = rows.filter("id % 7 = 0")
    expected_df = other_df.withColumn(
        "place", F.row_number().over(reference_window()).cast("long")
    )
    assert_same_table(groups.numbered(other_df), expected_df)


def test_hot_key_on_single_day_is_split_evenly(spark):
    is_hot = col("id") % 3 == 0
    key = when(is_hot, -1).otherwise(col("id") % 1000).alias("key")
    skewed_df = spark.range(1_500_000).select("id", key, lit(1).alias("day"))
    with session_settings(spark, {"spark.sql.shuffle.partitions": "8"}):
        groups = OrderedGroups.of(skewed_df, KEYS, ORDER)
    chunk_sizes_df = groups.chunked(skewed_df).groupBy("key", CHUNK).count()
    assert chunk_sizes_df.agg(F.max("count")).first()[0] < 1_500_000 / 50
    assert chunk_sizes_df.filter("key >= 0").count() == 1000


def test_small_or_uniform_inputs_have_no_hot_groups(spark, rows):
    assert find_hot_groups(rows, KEYS) is None
    assert (
        find_hot_groups(spark.range(1_500_000).withColumn("key", col("id") % 50), KEYS)
        is None
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_salted_join_matches_unsalted_join(rows, eager_splitting, how):
    join_keys = ["key", "day"]
    lookup_df = rows.filter("day < 3").groupBy(*join_keys).count()
    assert find_hot_groups(rows, join_keys) is not None
    assert_same_table(
        salted_lookup_join(rows, lookup_df, join_keys, how),
        rows.join(lookup_df, join_keys, how),
    )


def test_prefilter_reduces_input_without_dropping_top_k_rows(spark):
    candidates_df = prefilter_top_k(spark.range(2_000_000), 20_000, ["id"])
    n_rows, last_id = candidates_df.agg(count("*"), F.max("id")).first()
    assert 20_000 <= n_rows == last_id + 1 < 80_000


def test_global_row_numbers_are_correct_across_chunks(rows, eager_splitting):
    assert all(row.place == row.id + 1 for row in numbered(rows, ["id"]).collect())


def test_rank_index_finds_exact_positions(rows, eager_splitting):
    non_null_df = rows.dropna(subset="day")
    expected = sorted((row.day, row.id) for row in non_null_df.collect())
    index = RankIndex(non_null_df, ORDER, block=col("day"))
    positions = [1, 2, 200, len(expected)]
    assert index.keys_at(positions) == {
        position: expected[position - 1] for position in positions
    }
    with pytest.raises(IndexError):
        index.keys_at([len(expected) + 1])


@pytest.mark.parametrize(
    ("values", "expected"),
    [([], None), ([5], None), ([9, -4], -4), ([-(2**63), 1, 2, 3, 2**63 - 1], 1)],
)
def test_get_lower_median_returns_max_of_lower_half(spark, values, expected):
    df = table(spark, [{"seq": value} for value in values], make_schema(seq=LONG))
    assert get_lower_median(df, "seq") == expected


def test_group_above_row_limit_is_hot_regardless_of_share(spark):
    df = spark.range(30_000_000).selectExpr("if(id % 10 = 0, -1, id % 1000) AS ticker")
    hot_groups = find_hot_groups(df, ["ticker"])
    assert spark.range(-1, 1000).toDF("ticker").filter(
        hot_groups.contains
    ).collect() == [(-1,)]
