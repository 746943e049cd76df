"""Queries that run the streaming jobs over the stored feature topic and bar updates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import StructType

from candlewick.execution import run_concurrently
from candlewick.functions.dates import parse_date
from candlewick.operators import delivery, running_stats
from candlewick.operators.features import feature_table
from candlewick.operators.forest import fit_forest
from candlewick.operators.messages import decode_features, read_payloads
from candlewick.operators.new_bars import clean_recent_bars
from candlewick.operators.ranking import get_lower_median
from candlewick.operators.splitting import filter_since, time_split
from candlewick.plans import train
from candlewick.queries.bars import clean_bars
from candlewick.queries.dataset import feature_rows
from candlewick.queries.market_data import empty_without_training_rows, load, location
from candlewick.queries.model import train_and_save_model
from candlewick.queries.replay import read_final_rows, create_scratch_stream
from candlewick.schemas import STATISTICS_PAYLOAD
from candlewick.sources.models import save_model_version
from candlewick.sources.outputs import save_table
from candlewick.sources.tables import AppendTable
from candlewick.sources.topics import open_topic
from candlewick.storage import materialize, scratch_folder
from candlewick.streaming import bars, boards, monitoring, statistics
from candlewick.streaming.consumers import Consumers, compare_consumer_signals
from candlewick.streaming.deduplication import start_deduplication
from candlewick.streaming.runner import wait_for
from candlewick.streaming.scoring import SIGNAL_PAYLOAD, start_scoring


def _feature_topic_path(data_dir: str) -> str:
    return location(data_dir, "feature_messages")


def _read_published_payloads(
    spark: SparkSession, topic: str, schema: StructType
) -> DataFrame:
    return read_payloads(open_topic(spark, topic).read(), schema)


def _split_in_half(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split messages by `seq` into the first half (rounded down) and the remainder."""
    median_seq = get_lower_median(messages, "seq")
    is_first_half = lit(False) if median_seq is None else col("seq") <= median_seq
    return messages.filter(is_first_half), messages.filter(~is_first_half)


def decode_feature_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each feature message into a typed row, flagging corrupt messages."""
    table, run = create_scratch_stream(spark, "decoded")
    wait_for(
        monitoring.start_decoding(spark, _feature_topic_path(data_dir), table, run)
    )
    return AppendTable(spark, table, monitoring.DECODED_MESSAGE).read()


def skipped_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dead-letter table of messages skipped by a consumer, with the reason for each."""
    table, run = create_scratch_stream(spark, "dead-letters")
    wait_for(
        monitoring.start_dead_letters(spark, _feature_topic_path(data_dir), table, run)
    )
    return AppendTable(spark, table, delivery.SKIPPED_MESSAGE_SCHEMA).read()


def message_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the messages read, and how many were corrupt, were scored or produced statistics."""
    table, run = create_scratch_stream(spark, "counts")
    return read_final_rows(
        monitoring.start_message_counts(
            spark, _feature_topic_path(data_dir), table, run
        )
    )


def feature_drift_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each streamed feature's mean and out-of-range values against the training set."""
    table, run = create_scratch_stream(spark, "drift")
    baseline = time_split(feature_rows(spark, data_dir)).train
    return read_final_rows(
        monitoring.start_drift_monitor(
            baseline, _feature_topic_path(data_dir), table, run
        )
    )


def first_delivery_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the feature messages, keeping the first delivery of each."""
    topic, run = create_scratch_stream(spark, "first-deliveries")
    wait_for(start_deduplication(spark, _feature_topic_path(data_dir), topic, run))
    deduplicated = decode_features(open_topic(spark, topic).read(), ["ticker", "date"])
    return deduplicated.select("seq", "ticker", "date", "payload")


def message_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate, late and undated messages per ticker."""
    return delivery.delivery_audit(load(spark, data_dir, "feature_messages"))


def running_stats_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running statistics published by the statistics consumer."""
    topic, run = create_scratch_stream(spark, "statistics")
    wait_for(
        statistics.start_statistics(spark, _feature_topic_path(data_dir), topic, run)
    )
    return _read_published_payloads(spark, topic, STATISTICS_PAYLOAD)


def running_stats_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill running statistics from the stored topic in one batch and save them as a table."""
    stats = running_stats.running_statistics(load(spark, data_dir, "feature_messages"))
    return save_table(stats, scratch_folder(spark, "backfill"), "statistics")


def running_stats_handover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill running statistics for the first half of the topic, then stream the remainder."""
    source = _feature_topic_path(data_dir)
    handover_path = None
    topic, run = create_scratch_stream(spark, "statistics")
    median_seq = get_lower_median(load(spark, data_dir, "feature_messages"), "seq")
    if median_seq is not None:
        handover_path = scratch_folder(spark, "handover")
        statistics.backfill_statistics(spark, source, topic, handover_path, median_seq)
    wait_for(statistics.start_statistics(spark, source, topic, run, handover_path))
    origin = when(col("seq") <= lit(median_seq), "batch").otherwise("stream")
    return _read_published_payloads(spark, topic, STATISTICS_PAYLOAD).withColumn(
        "origin", origin
    )


def current_ticker_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest running statistics for each ticker from the live table."""
    table, run = create_scratch_stream(spark, "ticker-stats")
    return read_final_rows(
        boards.start_ticker_stats(spark, _feature_topic_path(data_dir), table, run)
    )


def trend_changes_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts emitted when a ticker's running trend changes direction."""
    topic, run = create_scratch_stream(spark, "alerts")
    wait_for(
        statistics.start_trend_alerts(spark, _feature_topic_path(data_dir), topic, run)
    )
    return _read_published_payloads(spark, topic, statistics.ALERT_PAYLOAD)


def trend_label_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often the running trend label predicts the next price move."""
    return running_stats.trend_label_accuracy(load(spark, data_dir, "feature_messages"))


@empty_without_training_rows(
    "seq long, ticker string, date string, adj_close double, volume double, prediction int,"
    " signal string, probability double"
)
def score_message_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predictions published by the scoring consumer using the saved model."""
    model_dir = train_and_save_model(spark, data_dir)
    topic, run = create_scratch_stream(spark, "predictions")
    wait_for(start_scoring(spark, model_dir, _feature_topic_path(data_dir), topic, run))
    return _read_published_payloads(spark, topic, SIGNAL_PAYLOAD).drop("model_version")


@empty_without_training_rows(
    "seq long, ticker string, model_version int, signal string, probability double"
)
def score_stream_model_swap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predictions from a stream stopped halfway and resumed with a retrained model."""
    first_half, second_half = _split_in_half(load(spark, data_dir, "feature_messages"))
    source = open_topic(spark, scratch_folder(spark, "features"))
    model_dir = scratch_folder(spark, "models")
    topic, run = create_scratch_stream(spark, "predictions")

    def publish_and_score(messages: DataFrame, batch_name: str) -> None:
        source.append(messages, batch_name)
        wait_for(start_scoring(spark, model_dir, source.location, topic, run))

    def train_and_score_first_half() -> None:
        train.train_direction_model(
            spark, location(data_dir, "feature_rows"), model_dir
        )
        publish_and_score(first_half, "early")

    recent_features = filter_since(feature_rows(spark, data_dir))
    _, retrained_model = run_concurrently(
        spark, train_and_score_first_half, lambda: fit_forest(recent_features)
    )
    save_model_version(spark, retrained_model, model_dir)
    publish_and_score(second_half, "late")
    predictions = _read_published_payloads(spark, topic, SIGNAL_PAYLOAD)
    return predictions.select("seq", "ticker", "model_version", "signal", "probability")


@empty_without_training_rows(
    "seq long, ticker string, scored boolean, signal string, probability double,"
    " trend_label string, data_points long, agree boolean"
)
def run_both_consumers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the signals of both consumers after stopping and resuming each independently."""
    model_dir = train_and_save_model(spark, data_dir)
    early_batch, remaining = _split_in_half(load(spark, data_dir, "feature_messages"))
    middle_batch, late_batch = _split_in_half(remaining)
    source = open_topic(spark, scratch_folder(spark, "features"))
    consumers = Consumers.under(
        spark, source.location, model_dir, scratch_folder(spark, "consumers")
    )
    source.append(early_batch, "early")
    wait_for(consumers.start_scoring())
    source.append(middle_batch, "middle")
    wait_for(consumers.start_statistics())
    source.append(late_batch, "late")
    wait_for(*consumers.start())
    return compare_consumer_signals(*consumers.outputs())


def new_bar_feature_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute features for each bar update that extends its ticker's history with a new day."""
    history = clean_recent_bars(load(spark, data_dir, "daily_bars"))
    updates_path = location(data_dir, "bar_updates")
    table, run = create_scratch_stream(spark, "new-features")
    wait_for(
        bars.start_bar_features(
            history, updates_path, table, scratch_folder(spark, "unused"), run
        )
    )
    return AppendTable(spark, table, bars.NEW_FEATURE_ROW).read()


@empty_without_training_rows(
    "update_id long, ticker string, date date, adj_close double, volume double, signal string,"
    " probability double"
)
def score_new_bars_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the bar updates that add a new day, using a model trained on the daily bars."""
    history = materialize(clean_bars(spark, data_dir), "clean-bars")
    model_dir = scratch_folder(spark, "models")
    rejected_dir = scratch_folder(spark, "unused")
    train.train_on_unscaled(feature_table(history), model_dir)
    topic, run = create_scratch_stream(spark, "predictions")
    updates_path = location(data_dir, "bar_updates")
    wait_for(
        bars.start_bar_scoring(
            history, updates_path, model_dir, topic, rejected_dir, run
        )
    )
    return _read_published_payloads(spark, topic, SIGNAL_PAYLOAD).select(
        col("seq").alias("update_id"),
        "ticker",
        parse_date(col("date")).alias("date"),
        "adj_close",
        "volume",
        "signal",
        "probability",
    )
