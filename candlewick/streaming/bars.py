"""Streaming ingestion of raw prices, from downloaded files and from individual bar updates."""

from collections.abc import Callable
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from candlewick.execution import cached, run_concurrently
from candlewick.operators import new_bars
from candlewick.operators.cleaning import clean_bars
from candlewick.operators.price_text import parse_bars
from candlewick.schemas import (
    BAR_UPDATE,
    CLEAN_BAR,
    MODEL_FEATURES,
    REJECTED_UPDATE,
    UNSCALED_FEATURE_ROW,
)
from candlewick.session import session_settings
from candlewick.sources.downloads import open_download
from candlewick.sources.models import load_model
from candlewick.sources.tables import AppendTable
from candlewick.sources.topics import open_result_topic
from candlewick.streaming.runner import StreamRun, emit, wait_for
from candlewick.streaming.scoring import prediction_messages

NEW_FEATURE_ROW = StructType(
    [
        BAR_UPDATE["update_id"],
        *[UNSCALED_FEATURE_ROW[name] for name in ("ticker", "date", *MODEL_FEATURES)],
    ]
)

# Unless this is lowered, Spark launches one listing task per file in a micro-batch.
_LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def start_file_ingest(
    spark: SparkSession,
    download: str,
    location: str,
    run: StreamRun,
    max_files: int | None = None,
) -> StreamingQuery:
    """Append cleaned bars from new price files to a table, at most `max_files` per micro-batch.

    Each ticker has one file and a file is never split across micro-batches, so deduplication
    happens within each batch and needs no state. Files must be fully written before being moved in.

    Spark's file source ignores names that begin with an underscore. Those files are listed at
    startup and on every batch, and each is appended under its own delivery ID.
    """
    files = open_download(spark, download)
    subscription = files.subscribe(max_files)
    table = AppendTable(spark, location, CLEAN_BAR)

    def ingest_hidden_files() -> None:
        for path in files.overlooked():
            delivery_id = f"file-{sha256(path.encode()).hexdigest()}"
            if not table.has(delivery_id):
                table.append(
                    clean_bars(parse_bars(files.copies_of([path]).pieces())),
                    delivery_id,
                )

    def ingest_batch(batch: DataFrame, batch_id: int) -> None:
        emit(
            clean_bars(parse_bars(subscription.pieces_of(batch))),
            table,
            batch_id,
            "clean bars",
        )
        ingest_hidden_files()

    ingest_hidden_files()
    return run.start_batches(subscription.stream, ingest_batch)


def ingest_files(
    spark: SparkSession,
    download: str,
    location: str,
    run: StreamRun,
    max_files: int | None = None,
) -> None:
    """Append cleaned bars from new price files to a table, blocking until the query terminates."""
    with session_settings(
        spark, {_LISTING_TASKS: str(spark.sparkContext.defaultParallelism)}
    ):
        wait_for(start_file_ingest(spark, download, location, run, max_files))


def _start_new_bar_stream(
    history: DataFrame,
    updates: str,
    set_aside: str,
    run: StreamRun,
    handler: Callable[[DataFrame, int], None],
) -> StreamingQuery:
    """Pass the features of each batch's new bars to `handler`, keeping recent bars as state."""
    spark = history.sparkSession
    quarantine = AppendTable(spark, set_aside, REJECTED_UPDATE)
    state = run.carried(spark, "recent_bars", CLEAN_BAR, ["ticker"])
    if not state.is_started():
        state.seed(new_bars.get_recent_bars(history))

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        recent_bars = state.before(batch_id, matching=batch)
        with cached(new_bars.append_new_bars(recent_bars, batch)) as combined:
            rejected = new_bars.get_unaccepted_updates(batch, combined)
            run_concurrently(
                spark,
                lambda: handler(new_bars.compute_new_bar_features(combined), batch_id),
                lambda: emit(rejected, quarantine, batch_id, "unused bars"),
                lambda: state.update(
                    batch_id, new_bars.get_recent_bars(combined), keys=combined
                ),
            )

    return run.start_batches(
        AppendTable(spark, updates, BAR_UPDATE).subscribe(), process_batch
    )


def start_bar_features(
    history: DataFrame, updates: str, location: str, set_aside: str, run: StreamRun
) -> StreamingQuery:
    """Append unscaled features for each raw bar that adds a new day to its ticker's history.

    `history` holds the cleaned bars that predate the stream and is read only on first start.
    Invalid, duplicate, corrected and late bars go to the quarantine table at `set_aside`.
    """
    table = AppendTable(history.sparkSession, location, NEW_FEATURE_ROW)

    def append_features(features: DataFrame, batch_id: int) -> None:
        emit(features, table, batch_id, "feature rows")

    return _start_new_bar_stream(history, updates, set_aside, run, append_features)


def start_bar_scoring(
    history: DataFrame,
    updates: str,
    models: str,
    destination: str,
    set_aside: str,
    run: StreamRun,
) -> StreamingQuery:
    """Like `start_bar_features`, but publish a prediction per new bar, with `update_id` as `seq`.

    Features are scaled using the ranges saved with the model.
    """
    spark = history.sparkSession
    saved_model = load_model(spark, models)
    topic = open_result_topic(spark, destination)
    scaler = saved_model.scaler()

    def publish_predictions(features: DataFrame, batch_id: int) -> None:
        scaled = scaler.apply(features).withColumnRenamed("update_id", "seq")
        emit(prediction_messages(scaled, saved_model), topic, batch_id, "predictions")

    return _start_new_bar_stream(history, updates, set_aside, run, publish_predictions)
