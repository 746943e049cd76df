"""End-to-end pipeline, from price files to a per-ticker signal summary."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, max_by

from candlewick.execution import run_concurrently
from candlewick.operators.forest import ForestSettings
from candlewick.operators.messages import decode_predictions, read_payloads
from candlewick.operators.reports import signal_board
from candlewick.plans.prepare import prepare_feature_dataset
from candlewick.plans.publish import publish_feature_messages
from candlewick.plans.train import train_direction_model
from candlewick.schemas import STATISTICS_PAYLOAD
from candlewick.sources.outputs import VersionedOutput, Version
from candlewick.streaming.consumers import Consumers
from candlewick.streaming.runner import wait_for


def ticker_summary(predictions_df: DataFrame, stats_df: DataFrame) -> DataFrame:
    """Per ticker, what the prediction messages and the statistics messages add up to."""
    signals_df = signal_board(decode_predictions(predictions_df)).drop(
        "last_seq", "last_signal"
    )
    prices_df = (
        read_payloads(stats_df, STATISTICS_PAYLOAD)
        .groupBy("ticker")
        .agg(count("*").alias("n_stats"), max_by("avg_price", "seq").alias("avg_price"))
    )
    return signals_df.join(prices_df, "ticker", "left").fillna({"n_stats": 0})


def run_pipeline(
    spark: SparkSession,
    download: str,
    output: str,
    settings: ForestSettings = ForestSettings(),
) -> Version:
    """Run the prepare, train, publish and consume stages, each reading persisted upstream output.

    The returned version contains every stage's output and the `summary` table.
    """
    with VersionedOutput(spark, output).replace() as run:
        dataset_path = run.path("prepared")
        models_path = run.path("models")
        topic_path = run.path("features")
        prepare_feature_dataset(spark, download, dataset_path)
        run_concurrently(
            spark,
            lambda: train_direction_model(spark, dataset_path, models_path, settings),
            lambda: publish_feature_messages(spark, dataset_path, topic_path),
        )
        consumers = Consumers.under(spark, topic_path, models_path, run.folder)
        wait_for(*consumers.start())
        run.write("summary", ticker_summary(*consumers.outputs()))
    return run
