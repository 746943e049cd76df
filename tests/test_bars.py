"""Tests for bar cleaning, features and statistics, using results that can be verified by hand."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import lit, spark_partition_id

from candlewick.operators import (
    cleaning,
    correlations,
    features,
    outliers,
    profiling,
    quality,
)
from candlewick.operators.histograms import histograms
from candlewick.operators.histories import Histories
from candlewick.operators.scaling import Scaler, fit_ranges
from candlewick.queries.bars import clean_bars
from candlewick.queries.market_data import load
from candlewick.schemas import BAR_VALUES, DOUBLE, RAW_BAR, make_schema
from candlewick.session import session_settings
from tests.compare import assert_same_table
from tests.market import make_bar, day, table


def make_numeric_df(spark, **columns):
    rows = [dict(zip(columns, values)) for values in zip(*columns.values())]
    return table(spark, rows, make_schema(**dict.fromkeys(columns, DOUBLE)))


def collect_features(spark, bars, **options):
    histories = Histories.of_raw_bars(table(spark, bars, RAW_BAR))
    return (
        features.feature_table(histories, **options).orderBy("ticker", "date").collect()
    )


def test_rejection_reason_is_first_failed_rule(spark):
    cases = {
        "nan": ({"close": math.nan, "date": "unknown"}, "missing"),
        "undated": ({"date": "2013-02-30", "open": 0.0}, "bad_date"),
        "half a share": ({"volume": 0.5}, "non_positive"),
        "zero open": ({"open": 0.0}, "non_positive"),
        "inverted": ({"low": 13.0}, "low_above_high"),
        "stray": ({"open": 13.0, "close": 1.0}, "outside_range"),
    }
    raw_df = table(
        spark, [make_bar(name, **fault) for name, (fault, _) in cases.items()], RAW_BAR
    )
    rejected_df = cleaning.rejected_bars(raw_df).select("ticker", "reason")
    assert dict(rejected_df.collect()) == {
        name: reason for name, (_, reason) in cases.items()
    }
    assert cleaning.clean_bars(raw_df).isEmpty()


def test_cleaning_keeps_valid_edge_case_bars(spark):
    flat_prices = dict.fromkeys(("open", "high", "low", "close"), 10.0)
    valid_bars = [
        make_bar(),
        make_bar(adj_close=0.1),
        make_bar(**flat_prices),
        make_bar(volume=100.75),
        make_bar(volume=1e30),
    ]
    clean_df = cleaning.clean_bars(table(spark, valid_bars * 2, RAW_BAR))
    assert sorted(row.volume for row in clean_df.collect()) == [
        100,
        100,
        100,
        100,
        2**63 - 1,
    ]


def test_quarantines_every_row_of_heavily_duplicated_invalid_bar(spark):
    duplicates_df = spark.range(250_001).select(
        *[lit(v).alias(k) for k, v in make_bar(open=0.0).items()]
    )
    counts_df = cleaning.rejected_bars(duplicates_df).groupBy("reason").count()
    assert dict(counts_df.collect()) == {"non_positive": 1, "duplicate": 250_000}


def test_audit_counts_each_failing_column_and_skips_later_stages(spark):
    raw_df = table(
        spark, [make_bar(open=13.0, close=1.0), make_bar(open=0.0, volume=0.5)], RAW_BAR
    )
    fault_counts = {
        (r.fault, r.column_name): r.n_rows for r in quality.audit_bars(raw_df).collect()
    }
    assert len(fault_counts) == 20
    assert {fault for fault, n_rows in fault_counts.items() if n_rows} == {
        ("outside_range", "open"),
        ("outside_range", "close"),
        ("fractional", "volume"),
        ("non_positive", "open"),
        ("non_positive", "volume"),
    }
    assert max(fault_counts.values()) == 1


def test_computes_features_for_rising_then_flat_price(spark):
    rising_bars = [
        make_bar("A", offset, float(price))
        for offset, price in enumerate([*range(1, 22), 21])
    ]
    rows = collect_features(
        spark, rising_bars + [make_bar("SHORT", offset) for offset in range(19)]
    )
    assert [(row.date, row.target) for row in rows] == [
        (day(19), 1),
        (day(20), 0),
        (day(21), 0),
    ]
    assert [row.day_of_week for row in rows] == [4, 5, 6]
    assert [row.ma5_ratio for row in rows] == pytest.approx(
        [20 / 18, 21 / 19, 21 / 19.8]
    )
    assert [row.ma20_ratio for row in rows] == pytest.approx(
        [20 / 10.5, 21 / 11.5, 21 / 12.45]
    )
    assert [row.ma_cross for row in rows] == pytest.approx([7.5, 7.5, 7.35])
    assert [row.price_change for row in rows] == pytest.approx([1 / 19, 1 / 20, 0])
    assert collect_features(spark, rising_bars, drop_last=True) == rows[:-1]


def test_flat_price_has_exactly_neutral_features(spark):
    rows = collect_features(spark, [make_bar("A", offset, 0.1) for offset in range(25)])
    assert {(r.ma5_ratio, r.ma20_ratio, r.ma_cross, r.price_change) for r in rows} == {
        (1, 1, 0, 0)
    }


def test_features_have_no_lookahead_or_cross_ticker_leakage(spark):
    history = [make_bar("A", offset, 10 + math.sin(offset)) for offset in range(30)]
    extra_bars = [
        make_bar("A", 30, 99.0),
        *[make_bar("A ", offset, 500.0) for offset in range(30)],
    ]
    assert (
        collect_features(spark, history + extra_bars)[:10]
        == collect_features(spark, history)[:10]
    )


def test_raw_and_clean_histories_produce_same_features(spark, odd_market):
    raw_df = load(spark, odd_market, "daily_bars").repartition(5)
    assert_same_table(
        features.feature_table(Histories.of_raw_bars(raw_df)),
        features.feature_table(clean_bars(spark, odd_market)),
    )


def test_ticker_skewed_only_by_duplicates_needs_no_split_points(spark, eager_splitting):
    raw_df = table(
        spark,
        [make_bar("A", offset, 10.0 + offset) for offset in range(3)] * 100,
        RAW_BAR,
    )
    histories = Histories.of_raw_bars(raw_df)
    labels_df = (
        features.next_day_labels(histories).orderBy("date").select("target", "is_last")
    )
    assert histories.groups.is_split and not histories.groups.cut_tree
    assert labels_df.collect() == [(1, False), (1, False), (0, True)]


@pytest.mark.parametrize("n_tickers", [100, 400])
def test_ranking_task_size_stays_bounded_as_input_grows(spark, n_tickers, capsys):
    bars = [
        make_bar(f"T{t}", offset, 10.0 + t + offset**3)
        for t in range(n_tickers)
        for offset in range(10)
    ]
    raw_df = table(spark, bars, RAW_BAR)
    expected = outliers.iqr_outliers_by_ticker(Histories.of_raw_bars(raw_df)).toArrow()
    skew_conf = {
        "spark.candlewick.skew.taskRows": "200",
        "spark.candlewick.skew.minGroupRows": "100",
    }
    with session_settings(spark, skew_conf):
        counts_df = outliers.iqr_outliers_by_ticker(Histories.of_raw_bars(raw_df))
        counts_df.explain()
        with_task_ids = counts_df.withColumn("task", spark_partition_id()).toArrow()
    values_per_task = with_task_ids.to_pandas().groupby("task").n_rows.sum()
    assert values_per_task.max() <= 2 * 200 * len(BAR_VALUES)
    assert capsys.readouterr().out.count("Exchange") == 1
    assert_same_table(with_task_ids.drop_columns("task"), expected)


def test_quartiles_interpolate_and_iqr_fences_are_inclusive(spark):
    df = make_numeric_df(
        spark, far=[1, 2, 3, 4, 100], on_fence=[1, 2, 3, 4, 7], four=[1, 2, 3, 4, None]
    )
    assert sorted(outliers.iqr_outliers(df, df.columns).collect()) == [
        ("far", 2, 4, -1, 7, 1, 20.0),
        ("four", 1.75, 3.25, -0.5, 5.5, 0, 0.0),
        ("on_fence", 2, 4, -1, 7, 0, 0.0),
    ]


@pytest.fixture(params=["odd rows", "sample market"])
def clean(request, spark, odd_market, test_data):
    data_dir = odd_market if request.param == "odd rows" else str(test_data / "sf0.01")
    return clean_bars(spark, data_dir)


def test_approx_quartiles_meet_rank_error_bound_and_counts_are_exact(clean):
    arrow_table = clean.toArrow()
    results = outliers.approx_iqr_outliers(clean).collect()
    assert {row.column_name for row in results} == set(BAR_VALUES)
    for row in results:
        column = arrow_table[row.column_name].to_numpy()
        assert row.n_rows == len(column)
        for probability, quartile in ((0.25, row.q1), (0.75, row.q3)):
            assert (column < quartile).sum() <= (probability + 0.001) * len(column) + 1
            assert (column <= quartile).sum() >= (probability - 0.001) * len(column) - 1
        margin = 1.5 * (row.q3 - row.q1)
        assert (row.lower_fence, row.upper_fence) == (row.q1 - margin, row.q3 + margin)
        fence_distance = np.maximum(row.lower_fence - column, column - row.upper_fence)
        assert row.n_outliers == (fence_distance > 1e-9).sum()


def test_approx_ticker_count_is_close_to_exact_distinct_count(clean):
    tickers_by_period = {}
    for row in clean.collect():
        for period in (str(row.date.year), "all"):
            tickers_by_period.setdefault(period, []).append(row.ticker)
    results = profiling.approx_tickers_per_year(clean).collect()
    assert {row.period: row.n_rows for row in results} == {
        p: len(t) for p, t in tickers_by_period.items()
    }
    for row in results:
        assert row.n_tickers == pytest.approx(
            len(set(tickers_by_period[row.period])), rel=0.05
        )


def test_constant_column_has_null_correlation_and_one_nonempty_bin(spark):
    df = make_numeric_df(
        spark, x=[1, 2, 4] * 9, y=[-2, -4, -8] * 9, flat=[0.1] * 27
    ).repartition(4)
    cells = correlations.correlation_matrix(df, df.columns).collect()
    matrix = {(a, b): corr for a, b, corr in cells}
    assert matrix["x", "x"] == 1 and matrix["x", "y"] == pytest.approx(-1)
    assert {r for pair, r in matrix.items() if "flat" in pair} == {None}
    bins = sorted(histograms(df, ["flat"], 4).collect())
    assert [row.n_rows for row in bins] == [0, 0, 27, 0]
    assert (bins[0].bin_low, bins[-1].bin_high) == pytest.approx((-0.4, 0.6))


def test_scaler_normalizes_fitted_range_without_clipping(spark):
    train_df = make_numeric_df(spark, x=[10, 20, 30], flat=[7, 7, 7])
    scaler = Scaler.from_table(fit_ranges(train_df, train_df.columns))
    assert scaler.apply(train_df).collect() == [(0, 0), (0.5, 0), (1, 0)]
    assert scaler.apply(make_numeric_df(spark, x=[50], flat=[5])).collect() == [(2, -2)]
