"""Test queries against hand-computed results on a small set of synthetic bars and messages."""

import json

import pytest

from candlewick.operators import drift
from candlewick.queries import bars, predictions, streams
from candlewick.schemas import MESSAGE
from tests import market
from tests.market import make_bar, day


def make_prediction_payload(day_offset, prediction, probability=0.6, ticker="A"):
    fields = {
        "ticker": ticker,
        "date": str(day(day_offset)),
        "probability": probability,
    }
    return json.dumps(
        {**fields, "prediction": prediction, "signal": ("DOWN", "UP")[prediction]}
    )


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    """Write a dataset with year-end prices 10, 20 and 15, then 15, then 30 after a nine-day gap."""
    prices = {28: 10.0, 29: 20.0, 30: 15.0, 31: 15.0, 40: 30.0}
    updates = [(30, 25.0), (41, 5.0), (41, 60.0), (28, -1.0)]
    prediction_payloads = [
        make_prediction_payload(28, 1, 0.9),
        make_prediction_payload(29, 0),
        make_prediction_payload(29, 1),
        make_prediction_payload(31, 0, 0.52),
        make_prediction_payload(40, 1),
    ]
    prediction_payloads += [
        make_prediction_payload(35, 1),
        make_prediction_payload(28, 1, ticker=None),
    ]
    feature_records = [
        {"ticker": "A", "Date": date}
        for date in ("2020-01-02", "2020-01-03", "2020-01-02", "NaT")
    ]
    return market.write_folder(
        tmp_path_factory.mktemp("by-hand"),
        daily_bars=[
            make_bar("A", day_offset, price) for day_offset, price in prices.items()
        ],
        bar_updates=[
            {"update_id": i, **make_bar("A", *update)}
            for i, update in enumerate(updates)
        ],
        prediction_messages=market.make_messages(prediction_payloads),
        feature_messages=market.make_messages(map(json.dumps, feature_records)),
    )


def rows(df, *columns):
    return [
        tuple(row[name] for name in columns or df.columns)
        for row in sorted(df.collect())
    ]


def test_prediction_outcomes(spark, data_dir):
    outcomes = rows(
        predictions.prediction_outcomes(spark, data_dir), "outcome", "correct"
    )
    assert outcomes == [
        (1, True),
        (0, True),
        (0, False),
        (1, False),
        *[(None, None)] * 3,
    ]


def test_confidence_calibration(spark, data_dir):
    bins = rows(predictions.confidence_calibration(spark, data_dir))
    assert bins == [(50, 1, 0.52, 0), (60, 2, 0.6, 0.5), (90, 1, 0.9, 1)]


def test_returns_after_signals(spark, data_dir):
    returns = rows(predictions.signal_next_returns(spark, data_dir))
    assert returns == [
        (2019, "DOWN", 1, -0.25),
        (2019, "UP", 2, 0.375),
        (2020, "DOWN", 1, 1),
    ]


def test_strategy_uses_latest_signal_per_day(spark, data_dir):
    (result,) = predictions.signal_strategy_returns(spark, data_dir).collect()
    assert result == ("A", day(28), day(40), 3, 2, pytest.approx(2 * 0.75 - 1), 2)


def test_updates_settle_and_revise_prediction_outcomes(spark, data_dir):
    assert rows(
        predictions.settle_predictions_stream(spark, data_dir), "status", "change"
    ) == [
        ("right", "none"),
        ("wrong", "revised"),
        ("right", "revised"),
        ("wrong", "none"),
        ("right", "settled"),
        ("unmatched", "none"),
        ("unusable", "none"),
    ]


def test_merge_bar_updates(spark, data_dir):
    merged = rows(bars.merge_bar_updates(spark, data_dir), "adj_close", "update_id")
    assert merged == [(10, None), (20, None), (25, 0), (15, None), (30, None), (60, 2)]


def test_history_gaps(spark, data_dir):
    assert rows(bars.history_gaps(spark, data_dir)) == [("A", day(31), day(40), 9)]


def test_iqr_outliers_for_single_ticker(spark, data_dir):
    outlier_counts_df = bars.iqr_outliers_by_ticker(spark, data_dir).filter(
        "column_name = 'close'"
    )
    assert rows(outlier_counts_df) == [("A", "close", 5, 15, 20, 1)]


def test_delivery_audit(spark, data_dir):
    assert rows(streams.message_delivery_audit(spark, data_dir)) == [
        ("A", 4, 1, 1, 1, -7, 2)
    ]


def test_feature_drift(spark):
    baseline = drift.compute_training_baseline(
        spark.sql("VALUES 0.25, 0.75").toDF("volume"), ["volume"]
    )
    messages = market.make_messages(
        json.dumps({"Volume": volume}) for volume in (0.75, 1.25, None)
    )
    drift_df = drift.feature_drift(market.table(spark, messages, MESSAGE), baseline)
    assert rows(drift_df) == [("volume", 0.25, 0.75, 0.5, 2, 1.0, 1)]
