"""Publish the feature dataset to a topic for downstream consumers."""

import logging
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, monotonically_increasing_id

from candlewick.operators.messages import encode_features
from candlewick.operators.quality import dataset_summary
from candlewick.operators.ranking import prefilter_top_k, top_k
from candlewick.sources.feature_dataset import read_feature_dataset
from candlewick.sources.topics import open_topic

log = logging.getLogger(__name__)

PUBLISH_ORDER = ("ticker", "date", "row_id")

# Default number of rows in a trial batch.
TRIAL_ROWS = 50_000


@dataclass(frozen=True)
class PublishResult:
    """Counts of rows and tickers loaded and messages sent."""

    n_rows: int
    n_tickers: int
    n_sent: int


def first_rows(features: DataFrame, n: int = TRIAL_ROWS) -> DataFrame:
    """Return the first `n` rows in publish order, with the row number in `place`."""
    return top_k(prefilter_top_k(features, n, PUBLISH_ORDER), n, *PUBLISH_ORDER)


def publish_feature_messages(
    spark: SparkSession,
    dataset: str,
    destination: str,
    limit: int | None = None,
    delivery: str | None = None,
) -> PublishResult:
    """Publish one JSON message per row, ordered by ticker and date, up to an optional `limit`.

    Rows are range-partitioned, sorted and numbered within each partition, so no task has to hold
    an entire ticker. Like offsets, sequence numbers are increasing but not consecutive. A
    file-based topic accepts each `delivery` ID only once, so reruns with that ID are idempotent.
    """
    features = read_feature_dataset(spark, dataset)
    summary = dataset_summary(features, dataset).first()
    if limit is not None:
        features = first_rows(features, limit)
    topic = open_topic(spark, destination)
    delivery = f"sent-{delivery or uuid.uuid4().hex}"
    if topic.has(delivery):
        log.info("%s is already in %s", delivery, destination)
        return PublishResult(summary.n_rows, summary.n_tickers, 0)
    seq = monotonically_increasing_id() + topic.next_seq()
    observation = Observation()
    messages = encode_features(features.orderBy(*PUBLISH_ORDER).withColumn("seq", seq))
    topic.append(messages.observe(observation, count("*").alias("n")), delivery)
    result = PublishResult(summary.n_rows, summary.n_tickers, observation.get["n"])
    log.info("%s to %s", result, destination)
    return result
