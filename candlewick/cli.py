"""Run a job from the command line. Topics are directories or `kafka://host:port/name`."""

import argparse
import logging
from collections.abc import Callable, Sequence
from functools import wraps

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from candlewick.operators.forest import ForestSettings
from candlewick.operators.splitting import time_split
from candlewick.plans import end_to_end, maintain, prepare, publish, report, train
from candlewick.session import get_session
from candlewick.sources.downloads import open_download, read_bars
from candlewick.sources.feature_dataset import read_feature_dataset
from candlewick.sources.outputs import VersionedOutput
from candlewick.sources.tables import ROWS, LiveTable
from candlewick.sources.topics import PartitionedTopic, open_result_topic
from candlewick.streaming import (
    bars,
    boards,
    deduplication,
    monitoring,
    scoring,
    statistics,
)
from candlewick.streaming.consumers import Consumers
from candlewick.streaming.reconciliation import start_reconciliation
from candlewick.streaming.runner import StreamRun, wait_for
from candlewick.streaming.settlement import start_settlement

_FOREST_OPTIONS = ("trees", "max_depth", "min_leaf", "seed")


def run_consumers(
    spark: SparkSession,
    source: str,
    models: str,
    predictions: str,
    statistics: str,
    run: StreamRun,
) -> None:
    """Run the scoring and statistics consumers concurrently."""
    consumers = Consumers(
        spark, source, models, predictions, statistics, run.checkpoint, run.interval
    )
    wait_for(*consumers.start())


def score_download(
    spark: SparkSession, download: str, models: str, output: str
) -> None:
    """Score a download's raw bars using a saved model and its scaling ranges."""
    train.score_raw_bars(read_bars(open_download(spark, download)), models, output)


def reconcile_consumers(
    spark: SparkSession,
    predictions: str,
    statistics: str,
    location: str,
    run: StreamRun,
) -> boards.Board:
    """Maintain a table that matches both consumers' Kafka records by source message."""
    topics = [
        open_result_topic(spark, address) for address in (predictions, statistics)
    ]
    if not all(isinstance(topic, PartitionedTopic) for topic in topics):
        raise ValueError(
            "only kafka:// and records: topics have offsets and redeliveries"
        )
    return start_reconciliation(
        *(topic.records(streaming=True) for topic in topics), location, run
    )


def compact_store(spark: SparkSession, store: str) -> None:
    """Compact a store with a full rewrite so that its older directories can be expired."""
    maintain.BarStore.existing(spark, store).compact()


def train_on_store(
    spark: SparkSession, store: str, models: str, settings: ForestSettings
) -> None:
    """Train on a store's features, and save the model with its scaling ranges."""
    features_df = maintain.BarStore.existing(spark, store).features.read()
    train.train_on_unscaled(features_df, models, settings)


def with_store_input(start_stream: Callable) -> Callable:
    """Wrap a streaming job to accept a store path instead of a DataFrame of cleaned bars."""

    @wraps(start_stream)
    def wrapper(spark: SparkSession, store: str, **kwargs: object) -> object:
        return start_stream(
            maintain.BarStore.existing(spark, store).bars.read(), **kwargs
        )

    return wrapper


def monitor_drift(
    spark: SparkSession, dataset: str, source: str, location: str, run: StreamRun
) -> boards.Board:
    """Maintain a drift table comparing the feature topic with a dataset's training split."""
    train_df = time_split(read_feature_dataset(spark, dataset)).train
    return monitoring.start_drift_monitor(train_df, source, location, run)


def show(spark: SparkSession, output: str, table: str, rows: int) -> None:
    """Print a table from a job's current output, or the `rows` of a live table."""
    if table == ROWS:
        LiveTable.at(spark, output).read().show(rows, truncate=False)
    else:
        VersionedOutput(spark, output).current().read(table).show(rows, truncate=False)


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job. Argument names match the job's parameters."""
    parser = argparse.ArgumentParser(prog="candlewick", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_job(
        name: str, job: Callable, *positional_args: str
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            name, help=job.__doc__.splitlines()[0].replace("%", "%%")
        )
        command.set_defaults(job=job)
        for arg_name in positional_args:
            command.add_argument(arg_name)
        return command

    def add_training_job(name: str, job: Callable, *positional_args: str) -> None:
        command = add_job(name, job, *positional_args)
        for option in _FOREST_OPTIONS:
            default = getattr(ForestSettings, option)
            command.add_argument(
                f"--{option.replace('_', '-')}", type=int, default=default
            )

    def add_stream_job(
        name: str, job: Callable, *positional_args: str
    ) -> argparse.ArgumentParser:
        command = add_job(name, job, *positional_args)
        command.add_argument(
            "--checkpoint", required=True, help="folder for position and state"
        )
        command.add_argument(
            "--interval", help='run on, every "10 seconds" say; else catch up'
        )
        command.add_argument(
            "--step-rows",
            type=int,
            default=StreamRun.step_rows,
            help="messages per commit",
        )
        return command

    command = add_job("prepare", prepare.prepare_feature_dataset, "download", "output")
    command.add_argument(
        "--largest", type=int, help="read only this many of the largest files"
    )
    add_training_job("train", train.train_direction_model, "dataset", "models")
    add_training_job("retrain", train.retrain_on_all_rows, "dataset", "models")
    add_training_job("tune", train.tune_direction_model, "dataset", "models")
    add_job("score-dataset", train.score_dataset, "dataset", "models", "output")
    add_job("score-download", score_download, "download", "models", "output")
    command = add_job(
        "publish", publish.publish_feature_messages, "dataset", "destination"
    )
    command.add_argument(
        "--limit", type=int, help="send only the first rows, as a trial"
    )
    command.add_argument(
        "--delivery", help="a name under which the rows are sent only once"
    )
    command = add_job(
        "backfill", statistics.backfill_statistics, "source", "destination", "handover"
    )
    command.add_argument("--last-seq", type=int, required=True)
    command = add_job("report", report.build_prediction_report, "source", "output")
    command.add_argument(
        "--limit", type=int, help="report only on the first predictions"
    )
    add_training_job("run-all", end_to_end.run_pipeline, "download", "output")
    add_job("show", show, "output", "table").add_argument(
        "--rows", type=int, default=20
    )

    add_stream_job(
        "consume", run_consumers, "source", "models", "predictions", "statistics"
    )
    add_stream_job("score", scoring.start_scoring, "models", "source", "destination")
    command = add_stream_job(
        "statistics", statistics.start_statistics, "source", "destination"
    )
    command.add_argument("--handover", help="continue from this output of backfill")
    add_stream_job("alerts", statistics.start_trend_alerts, "source", "destination")
    add_stream_job(
        "deduplicate", deduplication.start_deduplication, "source", "destination"
    )
    add_stream_job("decode", monitoring.start_decoding, "source", "location")
    add_stream_job("dead-letters", monitoring.start_dead_letters, "source", "location")
    add_stream_job(
        "count-messages", monitoring.start_message_counts, "source", "location"
    )
    add_stream_job("ticker-stats", boards.start_ticker_stats, "source", "location")
    add_stream_job("signal-board", boards.start_signal_board, "source", "location")
    command = add_stream_job("ingest", bars.ingest_files, "download", "location")
    command.add_argument("--max-files", type=int, help="files per micro-batch")
    add_stream_job(
        "reconcile", reconcile_consumers, "predictions", "statistics", "location"
    )
    add_stream_job("drift", monitor_drift, "dataset", "source", "location")

    add_job("build-store", maintain.build_store, "download", "store")
    add_job("apply-updates", maintain.apply_updates, "store", "updates", "delivery")
    add_job("compact-store", compact_store, "store")
    add_training_job("train-on-store", train_on_store, "store", "models")
    for name, start_stream, *positional_args in [
        ("bar-features", bars.start_bar_features, "updates", "location", "set_aside"),
        (
            "score-bars",
            bars.start_bar_scoring,
            "updates",
            "models",
            "destination",
            "set_aside",
        ),
        ("ticker-accuracy", boards.start_ticker_accuracy_board, "source", "location"),
        ("settle", start_settlement, "source", "updates", "location"),
    ]:
        add_stream_job(name, with_store_input(start_stream), "store", *positional_args)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected job, blocking until it terminates."""
    args = vars(build_parser().parse_args(argv))
    job = args.pop("job")
    if "checkpoint" in args:
        args["run"] = StreamRun(*map(args.pop, ("checkpoint", "interval", "step_rows")))
    if "trees" in args:
        args["settings"] = ForestSettings(**{o: args.pop(o) for o in _FOREST_OPTIONS})
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("candlewick").setLevel(logging.INFO)
    match job(get_session(), **args):
        case boards.Board(query=query) | (StreamingQuery() as query):
            wait_for(query)
