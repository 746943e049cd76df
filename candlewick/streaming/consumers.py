"""Scoring and running statistics as two independent consumers of one feature topic."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col
from pyspark.sql.streaming import StreamingQuery

from candlewick.operators.messages import read_payloads
from candlewick.schemas import STATISTICS_PAYLOAD
from candlewick.sources.topics import open_result_topic
from candlewick.streaming.runner import StreamRun
from candlewick.streaming.scoring import SIGNAL_PAYLOAD, start_scoring
from candlewick.streaming.statistics import start_statistics


@dataclass(frozen=True)
class Consumers:
    """The scoring and statistics consumers.

    Each has its own checkpoint and output topic, so either can stop and catch up independently.
    """

    spark: SparkSession
    source: str
    models: str
    predictions: str
    statistics: str
    checkpoints: str
    interval: str | None = None

    @classmethod
    def under(
        cls, spark: SparkSession, source: str, models: str, base_dir: str
    ) -> "Consumers":
        """Create consumers whose output topics and checkpoints are all under `base_dir`."""
        paths = (
            f"{base_dir}/{name}"
            for name in ("predictions", "statistics", "checkpoints")
        )
        return cls(spark, source, models, *paths)

    def start_scoring(self) -> StreamingQuery:
        """Start or resume the scoring consumer."""
        run = StreamRun(f"{self.checkpoints}/scoring", self.interval)
        return start_scoring(
            self.spark, self.models, self.source, self.predictions, run
        )

    def start_statistics(self) -> StreamingQuery:
        """Start or resume the statistics consumer."""
        run = StreamRun(f"{self.checkpoints}/statistics", self.interval)
        return start_statistics(self.spark, self.source, self.statistics, run)

    def start(self) -> list[StreamingQuery]:
        """Start or resume both consumers."""
        return [self.start_scoring(), self.start_statistics()]

    def outputs(self) -> list[DataFrame]:
        """The prediction messages and the statistics messages written so far."""
        return [
            open_result_topic(self.spark, t).read()
            for t in (self.predictions, self.statistics)
        ]


def compare_consumer_signals(
    predictions: DataFrame, statistics: DataFrame
) -> DataFrame:
    """Compare the signal and trend label for each message with a result from either consumer.

    Results are joined on `seq`, which identifies the source feature message in every topic type.
    """
    signals = read_payloads(predictions, SIGNAL_PAYLOAD).alias("signals")
    trends = read_payloads(statistics, STATISTICS_PAYLOAD).alias("trends")
    return signals.join(trends, "seq", "full").select(
        "seq",
        coalesce("signals.ticker", "trends.ticker").alias("ticker"),
        col("signal").isNotNull().alias("scored"),
        "signal",
        "probability",
        "trend_label",
        "data_points",
        (col("signal") == col("trend_label")).alias("agree"),
    )
