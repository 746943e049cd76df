"""Queries that report on the predictions topic and evaluate it against actual outcomes."""

from pyspark.sql import DataFrame, SparkSession

from candlewick.operators import messages, metrics, outcomes, reports
from candlewick.operators.cleaning import filter_valid_bars
from candlewick.plans.report import (
    build_prediction_report,
    report_metrics,
    store_predictions,
)
from candlewick.queries.market_data import load, location
from candlewick.queries.replay import read_final_rows, create_scratch_stream
from candlewick.schemas import BAR_UPDATE
from candlewick.sources.outputs import VersionedOutput
from candlewick.sources.tables import AppendTable
from candlewick.storage import scratch_folder
from candlewick.streaming import boards
from candlewick.streaming.settlement import start_settlement

_TOPIC = "prediction_messages"


def _load_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return messages.decode_predictions(load(spark, data_dir, _TOPIC))


def _load_valid_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_valid_bars(load(spark, data_dir, "daily_bars"))


def _load_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    price_moves = outcomes.compute_next_day_moves(_load_valid_bars(spark, data_dir))
    return outcomes.with_outcomes(_load_predictions(spark, data_dir), price_moves)


def decode_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the topic into a typed table, quarantine corrupt messages and return valid rows."""
    with VersionedOutput(
        spark, scratch_folder(spark, "predictions")
    ).replace() as version:
        return store_predictions(load(spark, data_dir, _TOPIC), version)


def prediction_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the reporting job and return all report metrics."""
    source = location(data_dir, _TOPIC)
    output = scratch_folder(spark, "report")
    return report_metrics(build_prediction_report(spark, source, output))


def prediction_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 5,000 predictions in the topic, ordered by date."""
    return reports.snapshot(_load_predictions(spark, data_dir))


def signal_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prediction count, UP and DOWN counts and shares, and mean confidence."""
    return reports.signal_kpis(_load_predictions(spark, data_dir))


def signal_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count predictions per signal, most frequent first."""
    return reports.signal_distribution(_load_predictions(spark, data_dir))


def confidence_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of model confidence with 30 equal-width bins."""
    return reports.confidence_histogram(_load_predictions(spark, data_dir))


def predicted_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sorted tickers that have predictions."""
    return reports.predictions_per_ticker(_load_predictions(spark, data_dir)).select(
        "ticker", "place"
    )


def ticker_signal_series(
    spark: SparkSession, data_dir: str, ticker: str | None = None
) -> DataFrame:
    """Return the price series with UP and DOWN signals, optionally filtered to one ticker."""
    return reports.signal_series(_load_predictions(spark, data_dir), ticker)


def top_up_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten tickers with the most UP signals."""
    return reports.top_up_tickers(_load_predictions(spark, data_dir))


def latest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 latest predictions by date, newest first."""
    return reports.latest_predictions(_load_predictions(spark, data_dir))


def live_signal_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the signal stream and return each ticker's signal counts and latest signal."""
    output, run = create_scratch_stream(spark, "signal-board")
    return read_final_rows(
        boards.start_signal_board(spark, location(data_dir, _TOPIC), output, run)
    )


def prediction_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each prediction to its actual next-day outcome."""
    return _load_outcomes(spark, data_dir).select(
        "seq", "ticker", "date", "prediction", "probability", "outcome", "correct"
    )


def outcome_classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, precision, recall and F1 of the predictions against actual price moves."""
    return metrics.classification_report(
        outcomes.filter_evaluable_predictions(_load_outcomes(spark, data_dir)),
        "outcome",
    )


def accuracy_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly accuracy to detect when the model needs retraining."""
    return outcomes.accuracy_by_month(_load_outcomes(spark, data_dir))


def confidence_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare prediction confidence with observed accuracy to assess calibration."""
    return outcomes.confidence_calibration(_load_outcomes(spark, data_dir))


def signal_next_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean next-day return after UP and DOWN signals per year."""
    return outcomes.returns_after_signals(_load_outcomes(spark, data_dir))


def live_ticker_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the accuracy stream and return each ticker's prediction accuracy."""
    output, run = create_scratch_stream(spark, "ticker-accuracy")
    source = location(data_dir, _TOPIC)
    return read_final_rows(
        boards.start_ticker_accuracy_board(
            _load_valid_bars(spark, data_dir), source, output, run
        )
    )


def signal_strategy_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare per-ticker returns from holding only after UP signals with buy-and-hold."""
    return outcomes.strategy_returns(
        _load_predictions(spark, data_dir), _load_valid_bars(spark, data_dir)
    )


def settle_predictions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the settlement stream, append bar updates, restart it and return the final ledger."""
    output, run = create_scratch_stream(spark, "ledger")
    updates = AppendTable(spark, scratch_folder(spark, "updates"), BAR_UPDATE)
    job_args = (
        _load_valid_bars(spark, data_dir),
        location(data_dir, _TOPIC),
        updates.location,
        output,
        run,
    )
    read_final_rows(start_settlement(*job_args))
    updates.append(load(spark, data_dir, "bar_updates"), "bar_updates")
    return read_final_rows(start_settlement(*job_args))
