"""Tests for physical plan properties that affect scalability, such as scans, shuffles and sorts."""

import re

import pytest

from candlewick.operators import ledger, reports, splitting
from candlewick.operators.messages import (
    decode_features,
    decode_predictions,
    has_features,
)
from candlewick.operators.updates import get_latest_valid_updates
from candlewick.queries import bars, features
from candlewick.queries.market_data import load
from candlewick.storage import materialize


@pytest.fixture
def plan(capsys):
    def get_physical_plan(df):
        df.explain()
        return capsys.readouterr().out

    return get_physical_plan


def test_unscaled_features_use_one_shuffle_and_one_sort(spark, odd_market, plan):
    physical_plan = plan(features.unscaled_features(spark, odd_market))
    assert (physical_plan.count("Exchange"), physical_plan.count("Sort [")) == (1, 1)


def test_hot_groups_recompute_windows_only_at_chunk_boundaries(
    spark, odd_market, plan, eager_splitting
):
    physical_plan = plan(features.unscaled_features(spark, odd_market))
    assert (physical_plan.count("FileScan"), physical_plan.count("Exchange")) == (3, 2)
    assert len(re.findall(r"FileScan parquet \[[^\]]*_seam", physical_plan)) == 2
    assert "EqualTo(_edge,true)" in physical_plan


def test_per_ticker_quartiles_avoid_collect_list(spark, odd_market, plan):
    physical_plan = plan(bars.iqr_outliers_by_ticker(spark, odd_market))
    assert "collect_list" not in physical_plan and physical_plan.count("Exchange") == 1


def test_cleaning_pushes_down_filters_and_deduplicates_before_shuffle(
    spark, odd_market, plan
):
    physical_plan = plan(bars.clean_bars(spark, odd_market))
    operators = re.findall(
        r"\+- (HashAggregate|Exchange|Filter|FileScan)", physical_plan
    )
    assert operators == [
        "HashAggregate",
        "Exchange",
        "HashAggregate",
        "Filter",
        "FileScan",
    ]
    assert "PushedFilters: [IsNotNull" in physical_plan


@pytest.mark.parametrize(
    "query", [bars.audit_daily_bars, bars.cleaning_funnel, features.correlation_matrix]
)
def test_metrics_are_computed_in_one_scan(spark, odd_market, plan, query):
    assert plan(query(spark, odd_market)).count("FileScan") == 1


def test_time_split_avoids_shuffle(spark, odd_market, plan):
    physical_plan = plan(
        splitting.time_split(load(spark, odd_market, "feature_rows")).train
    )
    assert "Exchange" not in physical_plan and "LessThanOrEqual(date" in physical_plan


def test_filters_do_not_reparse_json(spark, odd_market, plan):
    decoded_df = decode_features(load(spark, odd_market, "feature_messages"))
    filtered_df = decoded_df.filter(has_features()).filter("NOT corrupt")
    assert plan(filtered_df).count("from_json(StructField") == 1


def test_update_trading_days_uses_one_shuffle_and_one_sort(spark, odd_market, plan):
    days_df = materialize(
        ledger.build_initial_trading_days(bars.clean_bars(spark, odd_market)), "days"
    )
    latest_updates_df = materialize(
        get_latest_valid_updates(load(spark, odd_market, "bar_updates")), "winners"
    )
    physical_plan = plan(ledger.update_trading_days(days_df, latest_updates_df))
    assert (physical_plan.count("Exchange"), physical_plan.count("Sort [")) == (1, 1)


def test_top_k_reports_avoid_global_sort(spark, odd_market, plan):
    decoded_df = decode_predictions(load(spark, odd_market, "prediction_messages"))
    physical_plan = plan(reports.latest_predictions(decoded_df))
    assert "TakeOrderedAndProject" in physical_plan and "Exchange" not in physical_plan
