"""Build the prediction report tables that back dashboard metrics and charts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from candlewick.operators import reports
from candlewick.operators.messages import (
    decode_predictions,
    flag_predictions,
    filter_valid_predictions,
)
from candlewick.operators.ranking import prefilter_top_k, top_k
from candlewick.operators.reshape import to_metric_rows, to_long_format
from candlewick.sources.outputs import VersionedOutput, Version
from candlewick.sources.topics import open_result_topic
from candlewick.storage import materialize


def store_predictions(messages: DataFrame, version: Version) -> DataFrame:
    """Decode a topic once into the `messages` table and return the valid predictions.

    Corrupt messages are quarantined in the `corrupt=1` partition with their `seq` and payload.
    """
    corrupt = col("corrupt")
    flagged = flag_predictions(messages).withColumns(
        {"payload": when(corrupt, col("payload")), "corrupt": corrupt.cast("int")}
    )
    saved_messages = version.write("messages", flagged, partition_by=["corrupt"])
    return filter_valid_predictions(saved_messages.withColumn("corrupt", corrupt == 1))


def _take_first_messages(messages: DataFrame, min_valid: int) -> DataFrame:
    """Return a prefix with at least `min_valid` predictions if possible, decoding only that."""
    n = max(min_valid, 1)
    while True:
        n *= 2
        prefix = top_k(
            prefilter_top_k(messages, n, ["seq"], sample_on="seq"), n, "seq"
        ).drop("place")
        prefix = materialize(prefix, "opening")
        if prefix.count() < n or decode_predictions(prefix).count() >= min_valid:
            return prefix


def build_prediction_report(
    spark: SparkSession, source: str, output: str, limit: int | None = None
) -> Version:
    """Build a report on all predictions in a topic, or the first `limit`, replacing `output`.

    The topic is read once, so all sections use a consistent snapshot even as new messages arrive.
    """
    messages = open_result_topic(spark, source).read()
    selected_messages = (
        messages if limit is None else _take_first_messages(messages, limit)
    )
    with VersionedOutput(spark, output).replace() as version:
        predictions = store_predictions(selected_messages, version)
        if limit is not None:
            snapshot = version.write("snapshot", reports.snapshot(predictions, limit))
            predictions = snapshot.drop("place")
        version.write_all(
            {
                "series": reports.signal_series(predictions),
                "confidence": reports.confidence_histogram(predictions),
                "kpis": reports.signal_kpis(predictions),
                "signals": reports.signal_distribution(predictions),
                "tickers": reports.predictions_per_ticker(predictions),
                "top_up": reports.top_up_tickers(predictions),
                "latest": reports.latest_predictions(predictions),
            }
        )
    return version


def ticker_chart(report: Version, ticker: str) -> DataFrame:
    """Read one ticker's series from a report. Files are sorted by ticker for data skipping."""
    return report.read("series").filter(col("ticker") == ticker).orderBy("place")


def report_metrics(report: Version) -> DataFrame:
    """Return a saved report's metrics as (`section`, `item`, `value`) rows."""
    kpis = report.read("kpis")
    return to_metric_rows(
        {
            "kpi": to_long_format(kpis, kpis.columns),
            "signal": report.read("signals").select("signal", "n_predictions"),
            "confidence": report.read("confidence").select("bin", "n_predictions"),
            "ticker": report.read("tickers").select("ticker", "n_predictions"),
            "top_up": report.read("top_up").select("ticker", "n_up"),
            "latest": report.read("latest").select("seq", "place"),
        }
    )
