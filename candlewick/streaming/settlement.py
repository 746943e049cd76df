"""A ledger of published predictions whose outcomes are settled and revised as bars arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from candlewick.execution import cached, run_concurrently
from candlewick.functions.columns import safe_lit
from candlewick.operators import ledger
from candlewick.operators.hot_groups import salted_lookup_join
from candlewick.operators.messages import decode_predictions
from candlewick.operators.reshape import union_all
from candlewick.operators.updates import DAY_KEY, get_latest_valid_updates
from candlewick.schemas import BAR_UPDATE
from candlewick.sources.tables import AppendTable, LiveTable
from candlewick.sources.topics import open_result_topic
from candlewick.streaming.boards import Board
from candlewick.streaming.runner import StreamRun


def _predictions_for_days(days: DataFrame, entries: DataFrame) -> DataFrame:
    """Look up predictions by ticker and date, skipping files outside the date range of `days`."""
    date_range = days.agg(F.min("date"), F.max("date")).first()
    in_range = entries.filter(col("date").between(*map(safe_lit, date_range)))
    return salted_lookup_join(in_range, days, DAY_KEY, "inner", sample_on="seq").select(
        ledger.PREDICTION_COLUMNS
    )


def _days_to_settle(
    stored_days: DataFrame, predictions: DataFrame, bar_updates: DataFrame
) -> DataFrame:
    """Apply `update_trading_days` and keep days that are reopened or in the predictions' range.

    Computing that date range also populates the batch's cache in a single pass. Concurrent stages
    on a cold cache would each read and decode the batch.
    """
    min_date, max_date = map(
        safe_lit, predictions.agg(F.min("date"), F.max("date")).first()
    )
    tickers = (
        predictions.select("ticker").union(bar_updates.select("ticker")).distinct()
    )
    ticker_days = stored_days.join(tickers, "ticker", "left_semi")
    days = ledger.update_trading_days(
        ticker_days, get_latest_valid_updates(bar_updates)
    )
    return days.filter(col("is_reopened") | col("date").between(min_date, max_date))


def start_settlement(
    bars: DataFrame, source: str, updates: str, location: str, run: StreamRun
) -> Board:
    """Maintain one ledger row per prediction in the `source` topic, settled against known bars.

    `bars` holds the typed bars that predate the stream and is read only on first start. Both inputs
    feed one query with one checkpoint, which avoids race conditions. A batch writes only its own
    predictions and those for the days reopened by its updates. Predictions never expire.
    """
    spark = bars.sparkSession
    table = LiveTable(spark, location, ledger.LEDGER_ROW, ["seq"])
    state = run.carried(spark, "days", ledger.TRADING_DAY, DAY_KEY)
    if not state.is_started():
        state.seed(ledger.build_initial_trading_days(bars))

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            predictions, bar_updates = (
                batch.dropna(subset=column).select(f"{column}.*")
                for column in ("call", "bar")
            )
            with cached(
                _days_to_settle(state.before(batch_id), predictions, bar_updates)
            ) as days:
                reopened = days.filter("is_reopened").select(DAY_KEY)
                with cached(
                    _predictions_for_days(reopened, table.before(batch_id))
                ) as to_resettle:
                    entries = predictions.union(to_resettle).distinct()
                    run_concurrently(
                        spark,
                        lambda: table.update(
                            batch_id, ledger.settle_predictions(entries, days)
                        ),
                        lambda: state.update(batch_id, days.filter("is_updated")),
                    )

    prediction_stream = decode_predictions(open_result_topic(spark, source).subscribe())
    bar_stream = AppendTable(spark, updates, BAR_UPDATE).subscribe()
    streams = [
        prediction_stream.select(struct(*ledger.PREDICTION_COLUMNS).alias("call")),
        bar_stream.select(struct("*").alias("bar")),
    ]
    return Board(run.start_batches(union_all(streams), process_batch), table)
