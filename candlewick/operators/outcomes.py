"""Evaluate published predictions against realized price moves."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    expm1,
    greatest,
    lead,
    lit,
    log,
    max_by,
    min_by,
    struct,
    trunc,
    try_divide,
    when,
    year,
)

from candlewick.functions.signals import DOWN, UP
from candlewick.operators import metrics
from candlewick.operators.hot_groups import salted_lookup_join
from candlewick.schemas import BAR_VALUES, DOUBLE, LONG, TEXT, make_schema

# Lower bounds of the confidence bands, in percent.
CONFIDENCE_BANDS = range(50, 100, 5)

_HIT_COUNTS = ("n_predictions", "n_judged", "n_correct")
TICKER_ACCURACY = make_schema(
    ticker=TEXT, **dict.fromkeys(_HIT_COUNTS, LONG), accuracy=DOUBLE
)


def daily_prices(bars: DataFrame) -> DataFrame:
    """Aggregate bars to the `first_price` and last `price` per ticker and date.

    One row per day bounds each ticker's window partition by the number of dates. The input does
    not need to be deduplicated first.
    """
    bar = struct(*BAR_VALUES)
    return bars.groupBy("ticker", "date").agg(
        F.min(bar)["adj_close"].alias("first_price"),
        F.max(bar)["adj_close"].alias("price"),
    )


def trading_day_window() -> WindowSpec:
    """Return the window for `daily_prices`, partitioned by ticker and ordered by date."""
    return Window.partitionBy("ticker").orderBy("date")


def next_day_move_columns() -> dict[str, Column]:
    """Return expressions for the price move from a day's last bar to the next day's first.

    `outcome` is 1 if the price rose and 0 if it did not.
    """
    price = col("price")
    next_price = lead("first_price").over(trading_day_window())
    return {
        "outcome": (next_price > price).cast("int"),
        "next_return": next_price / price - 1,
    }


def compute_next_day_moves(bars: DataFrame) -> DataFrame:
    """Compute `next_day_move_columns` for each ticker and date that has a later trading day."""
    moves = daily_prices(bars).withColumns(next_day_move_columns())
    return moves.filter(col("outcome").isNotNull()).drop("first_price", "price")


def with_outcomes(predictions: DataFrame, moves: DataFrame) -> DataFrame:
    """Add `outcome`, `next_return` and `correct` to each prediction; null where not yet known."""
    joined = salted_lookup_join(
        predictions, moves, ["ticker", "date"], "left", sample_on="seq"
    )
    return joined.withColumn("correct", col("prediction") == col("outcome"))


def filter_evaluable_predictions(outcomes: DataFrame) -> DataFrame:
    """Return the rows that have both a prediction and an outcome."""
    return outcomes.dropna(subset=["prediction", "outcome"])


def accuracy_by_month(outcomes: DataFrame) -> DataFrame:
    """Compute the accuracy and majority-class baseline for each month."""
    return (
        filter_evaluable_predictions(outcomes)
        .groupBy(trunc("date", "month").alias("month_start"))
        .agg(
            count("*").alias("n_judged"),
            metrics.count_correct("outcome").alias("n_correct"),
            metrics.accuracy("outcome").alias("accuracy"),
            metrics.majority_share("outcome").alias("majority_share"),
        )
    )


def confidence_calibration(outcomes: DataFrame) -> DataFrame:
    """Compare mean predicted confidence with observed accuracy per confidence band."""
    probability = col("probability")
    band = greatest(
        *[when(probability >= lower / 100, lower) for lower in CONFIDENCE_BANDS]
    )
    return (
        filter_evaluable_predictions(outcomes)
        .filter(probability.between(0.5, 1))
        .groupBy(band.alias("band"))
        .agg(
            count("*").alias("n_judged"),
            avg(probability).alias("mean_confidence"),
            metrics.accuracy("outcome").alias("accuracy"),
        )
    )


def returns_after_signals(outcomes: DataFrame) -> DataFrame:
    """Compute the mean next-day return per year and signal."""
    return (
        outcomes.filter(col("signal").isin(UP, DOWN) & col("outcome").isNotNull())
        .groupBy(year("date").alias("year"), "signal")
        .agg(count("*").alias("n_signals"), avg("next_return").alias("mean_return"))
    )


def strategy_returns(predictions: DataFrame, bars: DataFrame) -> DataFrame:
    """Compare the compounded return of holding only after UP signals with buy-and-hold, per ticker.

    A day is included if it has a signal and a later trading day, and its latest signal is used.
    Both returns run from the first included day to the trading day after the last, and assume no
    transaction costs.
    """
    signals = (
        predictions.filter(col("signal").isin(UP, DOWN))
        .groupBy("ticker", "date")
        .agg(max_by(col("signal") == UP, "seq").alias("is_up"))
    )
    lead_cols = {
        f"next_{name}": lead(name).over(trading_day_window())
        for name in ("date", "price")
    }
    days = (
        daily_prices(bars).withColumns(lead_cols).filter(col("next_date").isNotNull())
    )
    log_return = when(col("is_up"), log("next_price") - log("price")).otherwise(0.0)
    return (
        days.join(signals, ["ticker", "date"])
        .groupBy("ticker")
        .agg(
            F.min("date").alias("start_date"),
            F.max("next_date").alias("end_date"),
            count("*").alias("n_days"),
            count_if("is_up").alias("n_up"),
            expm1(F.sum(log_return)).alias("strategy_return"),
            (max_by("next_price", "date") / min_by("price", "date") - 1).alias(
                "hold_return"
            ),
        )
    )


def ticker_accuracy(
    outcomes: DataFrame, previous_totals: DataFrame | None = None
) -> DataFrame:
    """Compute accuracy per ticker, optionally adding to a previous result of this function."""
    counts = outcomes.filter(col("ticker").isNotNull()).select(
        "ticker",
        lit(1).alias("n_predictions"),
        col("correct").isNotNull().cast("int").alias("n_judged"),
        col("correct").eqNullSafe(True).cast("int").alias("n_correct"),
    )
    if previous_totals is not None:
        counts = counts.unionByName(previous_totals.drop("accuracy"))
    totals = counts.groupBy("ticker").agg(
        *[F.sum(name).alias(name) for name in _HIT_COUNTS]
    )
    return totals.withColumn("accuracy", try_divide("n_correct", "n_judged"))
