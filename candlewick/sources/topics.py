"""JSON message topics backed by a folder, by Kafka, or by a folder of saved Kafka records.

Every topic type is read as rows of `seq` and `payload`, where `seq` is unique and orders each
ticker's messages. Writes take the rows produced by `encode_messages`.

A consumer's results (`are_answers`) are identified by the `seq` of their source message. Kafka
assigns its own offsets, so that `seq` is sent in a header, which also identifies redeliveries.
"""

from abc import ABC, abstractmethod
from collections.abc import Mapping
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    get,
    lit,
    map_from_arrays,
    shiftleft,
    try_element_at,
)
from pyspark.sql.types import ArrayType, BinaryType

from candlewick.functions.columns import named_struct
from candlewick.schemas import INT, LONG, MESSAGE, TEXT, make_schema
from candlewick.sources.tables import AppendTable

KAFKA_RECORD = make_schema(
    partition=INT,
    offset=LONG,
    value=BinaryType(),
    headers=ArrayType(make_schema(key=TEXT, value=BinaryType())),
)

_PARTITION_BITS = 16
_SOURCE_HEADER = "source_seq"
_SAVED_RECORDS = "records:"


class FolderTopic(AppendTable):
    """A topic stored as Parquet files. Messages retain the `seq` they are sent with."""

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location, MESSAGE)

    def partition_of(self, seq: Column) -> Column:
        """Return partition 0, since a folder topic has a single partition."""
        return lit(0)

    def next_seq(self) -> int:
        """Return the highest stored `seq` plus one, or 0 if the topic is empty."""
        return self.read().agg(coalesce(F.max("seq") + 1, lit(0))).first()[0]


def source_seq() -> Column:
    """Extract the source `seq` from a Kafka record's headers, or null if it is missing."""
    headers = F.filter("headers", lambda header: header["key"] == _SOURCE_HEADER)
    return get(headers, 0)["value"].cast("string").try_cast("long")


def from_kafka_records(records: DataFrame, are_answers: bool = False) -> DataFrame:
    """Convert Kafka records to messages.

    `seq` encodes the offset and partition. Results use their source `seq` instead, if present.
    """
    seq = shiftleft("offset", _PARTITION_BITS) + col("partition")
    seq = coalesce(source_seq(), seq) if are_answers else seq
    return records.select(
        seq.alias("seq"), col("value").cast("string").alias("payload")
    )


def to_kafka_records(messages: DataFrame, are_answers: bool = False) -> DataFrame:
    """Convert messages to Kafka records, partitioned for writing.

    Kafka guarantees per-key ordering only within one producer, so each ticker's messages are sent
    by a single task. Results are ordered by their source `seq` and need no shuffle.
    """
    if not are_answers:
        messages = messages.repartition("key").sortWithinPartitions("seq")
    header = named_struct(
        key=_SOURCE_HEADER, value=col("seq").cast("string").cast("binary")
    )
    return messages.select(
        "key", col("payload").alias("value"), array(header).alias("headers")
    )


class PartitionedTopic(ABC):
    """Base class for topics of `KAFKA_RECORD` rows with per-partition offsets."""

    are_answers: bool

    @abstractmethod
    def records(self, streaming: bool = False) -> DataFrame:
        """Read all raw records, as a batch or as a stream from the earliest offset."""

    def read(self) -> DataFrame:
        """Read all retained messages, deduplicating redelivered results."""
        messages = from_kafka_records(self.records(), self.are_answers)
        return messages.distinct() if self.are_answers else messages

    def subscribe(self) -> DataFrame:
        """Stream all messages, including redeliveries, from the earliest offset on first start."""
        return from_kafka_records(self.records(streaming=True), self.are_answers)

    def partition_of(self, seq: Column) -> Column:
        """Extract the partition number encoded in `seq`."""
        return seq.bitwiseAND((1 << _PARTITION_BITS) - 1).cast("int")


class KafkaTopic(PartitionedTopic):
    """A Kafka topic keyed by ticker, with at-least-once delivery.

    Requires the `spark-sql-kafka` connector, to which any extra `options` are passed.
    """

    def __init__(
        self,
        spark: SparkSession,
        servers: str,
        name: str,
        are_answers: bool,
        **options: str
    ):
        self.spark = spark
        self.name = name
        self.are_answers = are_answers
        self.connection = {"kafka.bootstrap.servers": servers, **options}

    def records(self, streaming: bool = False) -> DataFrame:
        """Read the records retained by the broker."""
        reader = self.spark.readStream if streaming else self.spark.read
        options = {
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "includeHeaders": "true",
        }
        return reader.format("kafka").options(**self.connection | options).load()

    def next_seq(self) -> int:
        """Return 0. The starting value is arbitrary because the broker assigns offsets."""
        return 0

    def has(self, delivery_id: str) -> bool:
        """Return False, since Kafka does not track delivery IDs."""
        return False

    def append(self, messages: DataFrame, delivery_id: str) -> None:
        """Publish messages to the topic."""
        writer = to_kafka_records(messages, self.are_answers).write.format("kafka")
        writer.options(**self.connection, topic=self.name).save()


class SavedRecords(PartitionedTopic):
    """Kafka records saved to a Parquet folder by an external process, readable without a broker."""

    def __init__(self, spark: SparkSession, location: str, are_answers: bool = False):
        self.table = AppendTable(spark, location, KAFKA_RECORD)
        self.are_answers = are_answers

    def records(self, streaming: bool = False) -> DataFrame:
        """Read the saved records."""
        return self.table.subscribe() if streaming else self.table.read()


Topic = FolderTopic | KafkaTopic | SavedRecords


def open_topic(spark: SparkSession, address: str, are_answers: bool = False) -> Topic:
    """Open a topic at `kafka://host:port/name?option=value`, `records:folder`, or a folder path."""
    url = urlsplit(address)
    if url.scheme == "kafka":
        options = dict(parse_qsl(url.query))
        return KafkaTopic(
            spark, url.netloc, url.path.strip("/"), are_answers, **options
        )
    if address.startswith(_SAVED_RECORDS):
        return SavedRecords(spark, address.removeprefix(_SAVED_RECORDS), are_answers)
    return FolderTopic(spark, address)


def open_result_topic(spark: SparkSession, address: str) -> Topic:
    """Open a topic of predictions, statistics or alerts."""
    return open_topic(spark, address, are_answers=True)


def is_after(topic: Topic, last_seqs: Mapping[int, int]) -> Column:
    """Match messages past their partition's last `seq`, or in a partition not in `last_seqs`."""
    partitions = lit(list(last_seqs))
    seqs = lit(list(last_seqs.values()))
    seq_by_partition = map_from_arrays(
        partitions.cast("array<int>"), seqs.cast("array<long>")
    )
    last_seq = try_element_at(seq_by_partition, topic.partition_of(col("seq")))
    return last_seq.isNull() | (col("seq") > last_seq)
