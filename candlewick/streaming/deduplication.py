"""Streaming deduplication of feature messages."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, sha2, struct, to_json, unhex
from pyspark.sql.streaming import StreamingQuery

from candlewick.operators.messages import decode_features
from candlewick.operators.reshape import union_all
from candlewick.schemas import DOUBLE, FEATURE_PAYLOAD
from candlewick.session import session_settings
from candlewick.sources.topics import open_topic
from candlewick.streaming.runner import StreamRun, emit

# Duplicates can arrive at any time, so state never expires and must be stored on disk.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def _content_digest() -> Column:
    """Hash a decoded message's fields with SHA-256. Adding zero normalizes -0.0 to 0.0."""
    fields = [
        (
            (col(field.name) + 0.0).alias(field.name)
            if field.dataType == DOUBLE
            else field.name
        )
        for field in FEATURE_PAYLOAD
    ]
    return unhex(sha2(to_json(struct(*fields)), 256)).alias("digest")


def start_deduplication(
    spark: SparkSession, source: str, destination: str, run: StreamRun
) -> StreamingQuery:
    """Deduplicate messages on their decoded fields, forwarding the first occurrence unchanged.

    Corrupt messages are dropped. The state is a 32-byte digest and a count per distinct message.
    A message is new if its count in this micro-batch equals its all-time count, in which case the
    batch also contains the first occurrence and its payload.
    """
    valid = decode_features(open_topic(spark, source).subscribe()).filter(
        ~col("corrupt")
    )
    message = struct("seq", col("ticker").alias("key"), "payload").alias("message")
    hashed = valid.select(_content_digest(), message)
    # Partial aggregation combines duplicates before the shuffle, which `dropDuplicates` cannot do.
    total_counts = hashed.groupBy("digest").agg(count("*").alias("n_ever"))
    topic = open_topic(spark, destination)

    def publish_new_messages(batch: DataFrame, batch_id: int) -> None:
        is_new = (count("message") == F.max("n_ever")).alias("is_new")
        deduplicated = batch.groupBy("digest").agg(
            F.min("message").alias("first"), is_new
        )
        emit(
            deduplicated.filter("is_new").select("first.*"),
            topic,
            batch_id,
            "first deliveries",
        )

    with session_settings(spark, _ROCKSDB_STATE_CONF):
        return run.start_batches(
            union_all([hashed, total_counts]), publish_new_messages, "update"
        )
