"""Helpers for starting streaming queries and awaiting their termination."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from candlewick.operators.ranking import RankIndex
from candlewick.schemas import LONG, make_schema
from candlewick.sources.tables import AppendTable, LiveTable, small_table
from candlewick.sources.topics import Topic
from candlewick.storage import materialize

log = logging.getLogger(__name__)

_POLL_SECONDS = 1
_STEP_COUNT_SCHEMA = make_schema(n_steps=LONG)


@dataclass(frozen=True)
class StreamRun:
    """Checkpoint location and trigger settings for a streaming query.

    With an `interval` such as "10 seconds", the query runs until stopped. Without one, it processes
    the available data and terminates. Either way, the next run resumes from the checkpoint.
    Streams that depend on message order commit at least every `step_rows` messages. That value
    must not change when resuming an interrupted batch.
    """

    checkpoint: str
    interval: str | None = None
    step_rows: int = 100_000_000

    def start_batches(
        self,
        rows: DataFrame,
        handler: Callable[[DataFrame, int], None],
        mode: str = "append",
    ) -> StreamingQuery:
        """Start a query that passes each micro-batch and its ID to `handler`."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = rows.writeStream.outputMode(mode).foreachBatch(handler)
        return (
            writer.option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
            .start()
        )

    def start_steps(
        self,
        messages: DataFrame,
        handler: Callable[[DataFrame, int], None],
        state: LiveTable,
    ) -> StreamingQuery:
        """Like `start_batches`, but process a backlog in steps of consecutive `seq` ranges.

        `handler` receives the step ID instead of the batch ID, and must finish by committing that
        ID to `state`. A batch that is retried after a failure then skips its completed steps.
        """
        spark = messages.sparkSession
        step_counts = self.carried(spark, "steps", _STEP_COUNT_SCHEMA)

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            first_id = step_counts.before(batch_id).first().n_steps if batch_id else 0
            *leading_steps, last_step = _split_into_steps(batch, self.step_rows)
            for step_id, step in enumerate(leading_steps, first_id):
                if not state.has(step_id):
                    handler(step, step_id)
            handler(last_step, first_id + len(leading_steps))
            step_counts.save(
                batch_id,
                small_table(
                    spark, [(first_id + len(leading_steps) + 1,)], _STEP_COUNT_SCHEMA
                ),
            )

        return self.start_batches(messages, process_batch)

    def carried(
        self,
        spark: SparkSession,
        name: str,
        schema: StructType,
        key: Sequence[str] = (),
    ) -> LiveTable:
        """Open a state table that persists across batches, stored under the checkpoint location."""
        return LiveTable(spark, f"{self.checkpoint}/carried/{name}", schema, key)


def _split_into_steps(batch: DataFrame, step_rows: int) -> list[DataFrame]:
    """Split a batch at exact ranks of `seq`, so that the split is deterministic across retries."""
    ranks = range(step_rows, batch.count(), step_rows)
    if not ranks:
        return [batch]
    backlog = materialize(batch.repartitionByRange("seq"), "backlog")
    seq = col("seq")
    bounds = sorted(
        key.seq for key in RankIndex.of_numbers(backlog, "seq").keys_at(ranks).values()
    )
    inner_ranges = [
        (seq > low) & (seq <= high) for low, high in zip(bounds, bounds[1:])
    ]
    return [
        backlog.filter(cond)
        for cond in (seq <= bounds[0], *inner_ranges, seq > bounds[-1])
    ]


def emit(
    rows: DataFrame, destination: AppendTable | Topic, batch_id: int, what: str
) -> None:
    """Append a micro-batch's output under a delivery ID that only a retry of the batch reuses.

    The query ID is stored in the checkpoint, so it is stable across restarts.
    """
    query_id = rows.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
    observation = Observation()
    observed = rows.observe(observation, count("*").alias("n"))
    destination.append(observed, f"batch-{batch_id:09d}-{query_id}")
    log.info("batch %d: %d %s", batch_id, observation.get["n"], what)


def wait_for(*queries: StreamingQuery) -> None:
    """Block until all queries have terminated.

    If one fails, the others keep running, and the first error is raised once they terminate.
    """
    running, failures = list(queries), []
    while running:
        query = running.pop(0)
        try:
            if not query.awaitTermination(_POLL_SECONDS):
                running.append(query)
        except StreamingQueryException as exc:
            log.error("stream %s failed: %s", query.id, exc)
            failures.append(exc)
    if failures:
        raise failures[0]
