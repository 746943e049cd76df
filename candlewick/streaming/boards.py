"""Live tables with one row per ticker, so that readers do not have to rescan a topic."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from candlewick.execution import cached
from candlewick.functions.columns import safe_lit
from candlewick.operators import outcomes, running_stats
from candlewick.operators.messages import decode_features, decode_predictions
from candlewick.operators.reports import signal_board
from candlewick.sources.tables import LiveTable
from candlewick.sources.topics import open_result_topic, open_topic
from candlewick.storage import materialize
from candlewick.streaming.runner import StreamRun

_EVALUATION_FIELDS = ("seq", "ticker", "date", "prediction")


@dataclass(frozen=True)
class Board:
    """A started streaming query and the table it maintains."""

    query: StreamingQuery
    table: LiveTable


def _upsert_by_ticker(aggregated: DataFrame, location: str, run: StreamRun) -> Board:
    """Upsert a streaming aggregation's changed rows into a table on every micro-batch."""
    table = LiveTable(
        aggregated.sparkSession, location, aggregated.schema.toNullable(), ["ticker"]
    )

    def upsert_batch(changes: DataFrame, batch_id: int) -> None:
        table.update(batch_id, changes)

    return Board(run.start_batches(aggregated, upsert_batch, mode="update"), table)


def start_ticker_stats(
    spark: SparkSession, source: str, location: str, run: StreamRun
) -> Board:
    """Maintain the latest running statistics per ticker past warm-up, from the feature topic."""
    decoded = decode_features(
        open_topic(spark, source).subscribe(), running_stats.INPUT_FIELDS
    )
    totals = running_stats.merge_totals(running_stats.message_totals(decoded))
    return _upsert_by_ticker(running_stats.statistics(totals), location, run)


def start_signal_board(
    spark: SparkSession, source: str, location: str, run: StreamRun
) -> Board:
    """Maintain each ticker's signal counts and latest signal, from the predictions topic."""
    predictions = decode_predictions(open_result_topic(spark, source).subscribe())
    return _upsert_by_ticker(signal_board(predictions), location, run)


def start_ticker_accuracy_board(
    bars: DataFrame, source: str, location: str, run: StreamRun
) -> Board:
    """Maintain each ticker's prediction accuracy against the typed bars available at startup.

    The join is replanned for each micro-batch, so it reads only the price moves in the batch's
    date range and can mitigate skew on whichever date is a hot key.
    """
    spark = bars.sparkSession
    moves = materialize(outcomes.compute_next_day_moves(bars), "moves")
    table = LiveTable(spark, location, outcomes.TICKER_ACCURACY, ["ticker"])

    def evaluate(messages: DataFrame, batch_id: int) -> None:
        with cached(
            decode_predictions(messages).select(*_EVALUATION_FIELDS)
        ) as predictions:
            date_range = predictions.agg(F.min("date"), F.max("date")).first()
            moves_in_range = moves.filter(
                col("date").between(*map(safe_lit, date_range))
            )
            evaluated = outcomes.with_outcomes(predictions, moves_in_range)
            previous_accuracy = table.before(batch_id, matching=predictions)
            table.update(
                batch_id, outcomes.ticker_accuracy(evaluated, previous_accuracy)
            )

    return Board(
        run.start_batches(open_result_topic(spark, source).subscribe(), evaluate), table
    )
