"""The statistics consumer and other streams built on per-ticker running totals.

These streams process every message in order. A keyed state function would use one task per
ticker, so the busiest ticker would bottleneck the whole stream. Instead, each micro-batch runs the
batch operator, which splits hot tickers, starting from the saved state of the tickers it contains.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from candlewick.execution import cached
from candlewick.operators import running_stats
from candlewick.operators.messages import decode_features, encode_messages
from candlewick.schemas import INT, LONG, STATISTICS_PAYLOAD, TEXT, make_schema
from candlewick.sources.outputs import VersionedOutput, Version
from candlewick.sources.topics import is_after, open_result_topic, open_topic
from candlewick.storage import materialize
from candlewick.streaming.runner import StreamRun, emit

ALERT_PAYLOAD = make_schema(
    ticker=TEXT, date=TEXT, trend_label=TEXT, data_points=LONG, change_no=LONG
)

# Per partition, the last `seq` that a backfill processed and the requested upper bound.
_POSITION_SCHEMA = make_schema(partition=INT, last_seq=LONG, up_to=LONG)


@dataclass(frozen=True)
class FeatureBatch:
    """A micro-batch of decoded feature messages and the prior totals for its tickers."""

    id: int
    decoded: DataFrame
    carried: DataFrame

    def running_totals(self) -> DataFrame:
        """Return the running totals for each message in the batch that has a ticker."""
        message_totals = running_stats.message_totals(self.decoded)
        return running_stats.running_totals(message_totals, self.carried)


def start_with_running_totals(
    messages: DataFrame,
    run: StreamRun,
    batch_handler: Callable[[FeatureBatch], None],
    fields: Sequence[str] = (),
    keep: Sequence[str] = (),
    start_from: DataFrame | None = None,
) -> StreamingQuery:
    """Pass each feature micro-batch to `batch_handler`, maintaining running totals as state.

    `fields` lists extra payload fields to decode, and `keep` lists extra message columns to retain.
    `start_from` seeds the state with totals from earlier messages and applies only on first start.
    """
    spark = messages.sparkSession
    state = run.carried(spark, "totals", running_stats.TOTALS, ["ticker"])
    if start_from is not None and not state.is_started():
        state.seed(start_from)
    all_fields = list(dict.fromkeys([*running_stats.INPUT_FIELDS, *fields]))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with (
            cached(
                decode_features(batch_df, all_fields).select("seq", *all_fields, *keep)
            ) as decoded,
            cached(state.before(batch_id, matching=decoded)) as prior_totals,
        ):
            batch_handler(FeatureBatch(batch_id, decoded, prior_totals))
            message_totals = running_stats.message_totals(decoded)
            state.update(
                batch_id,
                running_stats.merge_totals(message_totals.unionByName(prior_totals)),
            )

    return run.start_steps(messages, process_batch, state)


def _statistics_messages(running_totals: DataFrame) -> DataFrame:
    return encode_messages(
        running_stats.statistics(running_totals), STATISTICS_PAYLOAD.names
    )


def backfill_statistics(
    spark: SparkSession, source: str, destination: str, handover: str, last_seq: int
) -> Version:
    """Publish statistics for the stored messages up to `last_seq` in one batch.

    Per-ticker totals and the last `seq` of each partition are saved at `handover` so that
    `start_statistics` can resume from them. A rerun with the same `last_seq` processes the same
    messages, even if a partition has since grown, and is idempotent for a folder topic.
    """
    topic = open_topic(spark, source)
    output = VersionedOutput(spark, handover)
    history = topic.read().filter(col("seq") <= last_seq)
    is_same_request = col("up_to") == last_seq
    latest_versions = output.versions()[-1:]
    snapshot = next(
        (
            v
            for v in latest_versions
            if v.read("position").filter(is_same_request).head()
        ),
        None,
    )
    if snapshot:
        history = history.filter(~is_after(topic, _read_last_seqs(snapshot)))
    fields = running_stats.INPUT_FIELDS
    decoded = materialize(
        decode_features(history, fields).select("seq", *fields), "history"
    )
    message_totals = running_stats.message_totals(decoded)
    if not snapshot:
        position = decoded.groupBy(
            topic.partition_of(col("seq")).alias("partition")
        ).agg(F.max("seq").alias("last_seq"), lit(last_seq).cast("long").alias("up_to"))
        with output.replace() as snapshot:
            snapshot.write_all(
                {
                    "totals": running_stats.merge_totals(message_totals),
                    "position": position,
                }
            )
    messages = _statistics_messages(running_stats.running_totals(message_totals))
    open_result_topic(spark, destination).append(
        messages, f"backfill-{snapshot.number}-to-{last_seq}"
    )
    return snapshot


def _read_last_seqs(handover: Version) -> dict[int, int]:
    return {
        row.partition: row.last_seq
        for row in handover.read("position", _POSITION_SCHEMA).collect()
    }


def start_statistics(
    spark: SparkSession,
    source: str,
    destination: str,
    run: StreamRun,
    handover: str | None = None,
) -> StreamingQuery:
    """Publish running statistics for each message after its ticker's warm-up period.

    Given a `handover` from `backfill_statistics`, only messages after the backfill are processed.
    """
    source_topic = open_topic(spark, source)
    messages = source_topic.subscribe()
    start_from = None
    if handover is not None:
        snapshot = VersionedOutput(spark, handover).current()
        messages = messages.filter(is_after(source_topic, _read_last_seqs(snapshot)))
        start_from = snapshot.read("totals", running_stats.TOTALS)
    result_topic = open_result_topic(spark, destination)

    def publish_statistics(batch: FeatureBatch) -> None:
        emit(
            _statistics_messages(batch.running_totals()),
            result_topic,
            batch.id,
            "statistics messages",
        )

    return start_with_running_totals(
        messages, run, publish_statistics, start_from=start_from
    )


def start_trend_alerts(
    spark: SparkSession, source: str, destination: str, run: StreamRun
) -> StreamingQuery:
    """Publish an alert whenever a ticker's trend label changes between UP and DOWN."""
    result_topic = open_result_topic(spark, destination)
    state = run.carried(spark, "trends", running_stats.TREND_STATE, ["ticker"])

    def publish_alerts(batch: FeatureBatch) -> None:
        prior_trends = state.before(batch.id, matching=batch.decoded)
        with cached(running_stats.statistics(batch.running_totals())) as stats:
            with cached(running_stats.trend_changes(stats, prior_trends)) as changes:
                emit(
                    encode_messages(changes, ALERT_PAYLOAD.names),
                    result_topic,
                    batch.id,
                    "trend alerts",
                )
                state.update(
                    batch.id,
                    running_stats.next_trend_state(prior_trends, stats, changes),
                )

    return start_with_running_totals(
        open_topic(spark, source).subscribe(), run, publish_alerts
    )
