"""Feature topic monitoring: decoded messages, dead letters, message counts and feature drift."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType, StructType

from candlewick.operators import delivery, drift
from candlewick.operators.messages import decode_features
from candlewick.schemas import FEATURE_PAYLOAD, LONG, MODEL_FEATURES, make_schema
from candlewick.sources.tables import AppendTable, LiveTable, small_table
from candlewick.sources.topics import open_topic
from candlewick.streaming.boards import Board
from candlewick.streaming.runner import StreamRun, emit
from candlewick.streaming.statistics import FeatureBatch, start_with_running_totals

log = logging.getLogger(__name__)

DECODED_MESSAGE = StructType(
    [*make_schema(seq=LONG, corrupt=BooleanType()), *FEATURE_PAYLOAD]
)


def start_decoding(
    spark: SparkSession, source: str, location: str, run: StreamRun
) -> StreamingQuery:
    """Append every feature message to a table as a typed row, with corrupt ones flagged."""
    decoded = decode_features(open_topic(spark, source).subscribe())
    table = AppendTable(spark, location, DECODED_MESSAGE)

    def append_batch(batch: DataFrame, batch_id: int) -> None:
        emit(batch, table, batch_id, "decoded messages")

    return run.start_batches(decoded, append_batch)


def start_dead_letters(
    spark: SparkSession, source: str, location: str, run: StreamRun
) -> StreamingQuery:
    """Append each message that a consumer skips to a dead-letter table, with the reason."""
    table = AppendTable(spark, location, delivery.SKIPPED_MESSAGE_SCHEMA)

    def write_dead_letters(batch: FeatureBatch) -> None:
        skipped = delivery.skipped_messages(batch.decoded, batch.carried)
        emit(skipped, table, batch.id, "dead letters")

    messages = open_topic(spark, source).subscribe()
    return start_with_running_totals(
        messages, run, write_dead_letters, MODEL_FEATURES, keep=["corrupt", "payload"]
    )


def start_message_counts(
    spark: SparkSession, source: str, location: str, run: StreamRun
) -> Board:
    """Maintain a single row counting messages read and results expected from each consumer."""
    table = LiveTable(spark, location, delivery.MESSAGE_COUNTS_SCHEMA)
    if not table.is_started():
        table.seed(small_table(spark, [(0, 0, 0, 0)], table.schema))

    def update_counts(batch: FeatureBatch) -> None:
        counts = delivery.count_messages(
            batch.decoded, batch.carried, table.before(batch.id)
        )
        log.info(
            "batch %d: %s", batch.id, table.save(batch.id, counts).first().asDict()
        )

    messages = open_topic(spark, source).subscribe()
    return Board(
        start_with_running_totals(
            messages, run, update_counts, MODEL_FEATURES, keep=["corrupt"]
        ),
        table,
    )


def start_drift_monitor(
    train: DataFrame, source: str, location: str, run: StreamRun
) -> Board:
    """Maintain one row per feature comparing all messages so far with the training baseline."""
    spark = train.sparkSession
    baseline = drift.compute_training_baseline(train)
    drift_metrics = drift.feature_drift(open_topic(spark, source).subscribe(), baseline)
    table = LiveTable(spark, location, drift_metrics.schema.toNullable())
    if not table.is_started():
        table.seed(
            small_table(
                spark, [(*stats, 0, None, 0) for stats in baseline], table.schema
            )
        )

    def save_batch(batch: DataFrame, batch_id: int) -> None:
        table.save(batch_id, batch)

    return Board(run.start_batches(drift_metrics, save_batch, mode="complete"), table)
