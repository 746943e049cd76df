"""Metrics and chart series for the prediction report, computed from decoded predictions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    count,
    count_if,
    desc,
    struct,
    when,
)

from candlewick.functions.numbers import percent, fast_round
from candlewick.functions.signals import DOWN, UP
from candlewick.operators.histograms import histograms
from candlewick.operators.ordered_groups import OrderedGroups
from candlewick.operators.ranking import prefilter_top_k, numbered, top_k

# Default sizes of the report's sections.
SNAPSHOT_MESSAGES = 5_000
CONFIDENCE_BINS = 30
TOP_TICKERS = 10
LATEST_PREDICTIONS = 20


def _n_signals(signal: str) -> Column:
    return count_if(col("signal") == signal)


def snapshot(predictions_df: DataFrame, n: int = SNAPSHOT_MESSAGES) -> DataFrame:
    """Return a bounded preview of the first `n` predictions to arrive, ranked by date."""
    head_df = (
        prefilter_top_k(predictions_df, n, ["seq"], sample_on="seq")
        .orderBy("seq")
        .limit(n)
    )
    return top_k(head_df, n, asc_nulls_last("date"), asc_nulls_last("ticker"), "seq")


def signal_kpis(predictions_df: DataFrame) -> DataFrame:
    """Return one row with the total, each signal's count and percentage, and mean confidence."""
    total = count("*")
    return predictions_df.agg(
        total.alias("n_total"),
        _n_signals(UP).alias("n_up"),
        _n_signals(DOWN).alias("n_down"),
        percent(_n_signals(UP), total, 1).alias("up_percent"),
        percent(_n_signals(DOWN), total, 1).alias("down_percent"),
        fast_round(avg("probability"), 3).alias("mean_confidence"),
    )


def _count_by(predictions_df: DataFrame, column: str) -> DataFrame:
    non_null_df = predictions_df.filter(col(column).isNotNull())
    return non_null_df.groupBy(column).agg(count("*").alias("n_predictions"))


def signal_distribution(predictions_df: DataFrame) -> DataFrame:
    """Count predictions per signal, ranked by descending frequency in `place`."""
    counts_df = _count_by(predictions_df, "signal").withColumn(
        "rarity", -col("n_predictions")
    )
    ranked_df = numbered(counts_df, ["rarity", "signal"])
    return ranked_df.select("signal", "n_predictions", col("place").cast("int"))


def predictions_per_ticker(predictions_df: DataFrame) -> DataFrame:
    """Count predictions per ticker, with each ticker's alphabetical rank in `place`."""
    return numbered(_count_by(predictions_df, "ticker"), ["ticker"])


def confidence_histogram(
    predictions_df: DataFrame, bins: int = CONFIDENCE_BINS
) -> DataFrame:
    """Compute a histogram of the model's confidence."""
    histogram_df = histograms(predictions_df, ["probability"], bins)
    return histogram_df.drop("column_name").withColumnRenamed("n_rows", "n_predictions")


def signal_series(predictions_df: DataFrame, ticker: str | None = None) -> DataFrame:
    """Return price series in chart order with UP and DOWN markers, for one or all tickers."""
    points_df = predictions_df.dropna(subset=["ticker", "date"]).select(
        "seq", "ticker", "date", "adj_close", "signal"
    )
    if ticker is not None:
        points_df = points_df.filter(col("ticker") == ticker)
    groups = OrderedGroups.of(points_df, ["ticker"], ["date", "seq"], sample_on="seq")
    return groups.numbered(groups.settled(points_df)).select(
        "seq",
        "ticker",
        "place",
        "date",
        "adj_close",
        when(col("signal") == UP, col("adj_close")).alias("up_price"),
        when(col("signal") == DOWN, col("adj_close")).alias("down_price"),
    )


def signal_points(predictions_df: DataFrame, ticker: str, signal: str) -> DataFrame:
    """Return the dates and prices of predictions matching the given ticker and signal."""
    is_match = (col("ticker") == ticker) & (col("signal") == signal)
    return predictions_df.filter(is_match).select("date", "adj_close")


def top_up_tickers(predictions_df: DataFrame, k: int = TOP_TICKERS) -> DataFrame:
    """Return the `k` tickers with the most UP signals, breaking ties by ascending ticker."""
    counts_df = _count_by(predictions_df.filter(col("signal") == UP), "ticker")
    return top_k(
        counts_df.withColumnRenamed("n_predictions", "n_up"), k, desc("n_up"), "ticker"
    )


def latest_predictions(
    predictions_df: DataFrame, k: int = LATEST_PREDICTIONS
) -> DataFrame:
    """Return the `k` latest predictions by date across tickers, breaking ties by latest arrival."""
    dated_df = predictions_df.filter(col("date").isNotNull()).select(
        "seq",
        "date",
        "ticker",
        col("adj_close").alias("price"),
        "signal",
        "probability",
    )
    return top_k(dated_df, k, desc("date"), desc("seq"))


def signal_board(predictions_df: DataFrame) -> DataFrame:
    """Return each ticker's signal counts, mean confidence and latest signal by date.

    This is a plain aggregation, so it also supports streaming and is independent of arrival order.
    """
    latest = F.max(when(col("date").isNotNull(), struct("date", "seq", "signal")))
    return (
        predictions_df.filter(col("ticker").isNotNull())
        .groupBy("ticker")
        .agg(
            count("*").alias("n_predictions"),
            _n_signals(UP).alias("n_up"),
            _n_signals(DOWN).alias("n_down"),
            avg("probability").alias("mean_confidence"),
            latest["seq"].alias("last_seq"),
            latest["date"].alias("last_date"),
            latest["signal"].alias("last_signal"),
        )
    )
