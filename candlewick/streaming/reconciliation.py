"""Reconciliation of both consumers' partitioned output topics by source message."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    from_json,
    greatest,
    inline,
    lit,
    min_by,
)

from candlewick.execution import cached
from candlewick.operators.reshape import union_all
from candlewick.schemas import DOUBLE, INT, LONG, TEXT, make_schema
from candlewick.sources.tables import LiveTable
from candlewick.sources.topics import source_seq
from candlewick.streaming.boards import Board
from candlewick.streaming.runner import StreamRun

RECONCILED_MESSAGE = make_schema(
    seq=LONG,
    partition_no=INT,
    ticker=TEXT,
    prediction_offset=LONG,
    statistics_offset=LONG,
    adj_close=DOUBLE,
    trend_label=TEXT,
    data_points=LONG,
    n_redelivered=LONG,
)

# Payload fields read from each topic, in addition to the ticker.
_FIELDS_BY_TOPIC = {
    "prediction": ("adj_close",),
    "statistics": ("trend_label", "data_points"),
}
_OFFSET_SCHEMA = make_schema(topic=TEXT, partition_no=INT, last_offset=LONG)
_PARTITION_KEYS = ["topic", "partition_no"]


def start_reconciliation(
    predictions: DataFrame, statistics: DataFrame, location: str, run: StreamRun
) -> Board:
    """Maintain one row per feature message that has a result, from two streams of Kafka records.

    Results are matched on the source `seq` in their headers, since offsets differ between topics;
    records without one are skipped. Each row holds the first record from each topic, and later
    ones are counted in `n_redelivered`. Records must arrive in order within each partition, and
    those at or below the partition's last processed offset are treated as already read.
    """
    spark = predictions.sparkSession
    table = LiveTable(spark, location, RECONCILED_MESSAGE, ["seq"])
    offset_state = run.carried(spark, "positions", _OFFSET_SCHEMA)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        prev_offsets = offset_state.before(batch_id)
        last_offset = col("last_offset")
        joined = batch.join(
            broadcast(prev_offsets), _PARTITION_KEYS, "left"
        )  # one row per partition
        with cached(
            joined.filter(last_offset.isNull() | (col("offset") > last_offset))
        ) as unread:
            offsets = prev_offsets.union(unread.select(*_PARTITION_KEYS, "offset"))
            new_offsets = offsets.groupBy(_PARTITION_KEYS).agg(
                F.max(last_offset).alias("last_offset")
            )
            # Save the offsets first to populate the cache in a single pass. Concurrent stages
            # on a cold cache would each read and decode the batch.
            offset_state.save(batch_id, new_offsets)
            results = unread.dropna(subset="seq")
            merged = _merge(
                union_all([results, table.before(batch_id, matching=results)])
            )
            table.update(batch_id, merged)

    combined = union_all(
        [
            _to_reconciliation_rows(predictions, "prediction"),
            _to_reconciliation_rows(statistics, "statistics"),
        ]
    )
    return Board(run.start_batches(combined, process_batch), table)


def _to_reconciliation_rows(records: DataFrame, topic: str) -> DataFrame:
    """Convert each Kafka record to a partial reconciliation row."""
    payload_schema = make_schema(
        **{
            f: RECONCILED_MESSAGE[f].dataType
            for f in ("ticker", *_FIELDS_BY_TOPIC[topic])
        }
    )
    return records.select(
        lit(topic).alias("topic"),
        "offset",
        source_seq().alias("seq"),
        col("partition").alias("partition_no"),
        col("offset").alias(f"{topic}_offset"),
        inline(array(from_json(col("value").cast("string"), payload_schema))),
        lit(0).cast("long").alias("n_redelivered"),
    )


def _merge(df: DataFrame) -> DataFrame:
    """Merge rows by `seq`, keeping each topic's first row and counting the rest as redeliveries."""
    topic_aggs: list[Column] = []
    n_redelivered = F.sum("n_redelivered")
    for topic, fields in _FIELDS_BY_TOPIC.items():
        offset = f"{topic}_offset"
        topic_aggs += [
            F.min(offset).alias(offset),
            *(min_by(f, offset).alias(f) for f in fields),
        ]
        n_redelivered += greatest(count(offset) - 1, lit(0))
    shared_aggs = [F.min(name).alias(name) for name in ("partition_no", "ticker")]
    return df.groupBy("seq").agg(
        *shared_aggs, *topic_aggs, n_redelivered.alias("n_redelivered")
    )
