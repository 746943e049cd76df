"""Compute the next-day label and model features from clean bars or their `Histories`.

Windows are based on rows, not calendar days, so they skip holidays and removed bars.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql.functions import col, lag, lead, lit, month, weekday, when

from candlewick.operators.histories import Bars, as_histories
from candlewick.schemas import FEATURE_COLUMNS

SHORT_WINDOW, LONG_WINDOW = 5, 20

# Number of leading rows per ticker that have no long moving average yet.
WARM_UP_ROWS = LONG_WINDOW - 1


def trailing_means(
    column: str, lengths: Sequence[int], history: WindowSpec
) -> list[Column]:
    """Return a moving average per length, ending at the current row; null until the window is full.

    Means are computed from deviations from the current value, so a constant price equals its mean
    exactly and leaves no floating-point error for the scaler to amplify.
    """
    value = col(column)
    deviations = [
        lag(value, offset).over(history) - value for offset in range(1, max(lengths))
    ]
    prefix_sums = [lit(0.0), *accumulate(deviations)]
    return [value + prefix_sums[length - 1] / length for length in lengths]


def label_columns(history: WindowSpec) -> dict[str, Column]:
    """Build `is_last` and `target`: 1 if the next adjusted close exists and is higher, else 0."""
    next_price = lead("adj_close").over(history)
    return {
        "target": when(next_price > col("adj_close"), 1).otherwise(0),
        "is_last": next_price.isNull(),
    }


def mean_columns(history: WindowSpec) -> dict[str, Column]:
    """Build the short and long moving averages of the adjusted close, and flag when both exist."""
    short, long = trailing_means("adj_close", (SHORT_WINDOW, LONG_WINDOW), history)
    warmed_up = lag("adj_close", WARM_UP_ROWS).over(history).isNotNull()
    return {"ma5": short, "ma20": long, "warmed_up": warmed_up}


def return_columns(history: WindowSpec) -> dict[str, Column]:
    """Build the simple return since the previous row, as a fraction."""
    return {"price_change": col("adj_close") / lag("adj_close").over(history) - 1}


def trend_columns() -> dict[str, Column]:
    """Build the ratio of price to each moving average, and the averages' spread in price units."""
    price = col("adj_close")
    short = col("ma5")
    long = col("ma20")
    return {
        "ma5_ratio": price / short,
        "ma20_ratio": price / long,
        "ma_cross": short - long,
    }


def same_day_columns() -> dict[str, Column]:
    """Build the daily range relative to the low, the weekday (Monday = 0) and the month."""
    return {
        "volatility": (col("high") - col("low")) / col("low"),
        "day_of_week": weekday("date"),
        "month": month("date"),
    }


def finalize_features(windowed: DataFrame) -> DataFrame:
    """Drop warm-up rows from bars with moving averages and add the remaining features."""
    return windowed.filter("warmed_up").withColumns(
        {**trend_columns(), **same_day_columns()}
    )


def next_day_labels(bars: Bars, drop_last: bool = False) -> DataFrame:
    """Label each bar. `drop_last` excludes bars whose next price is unknown."""
    labelled = as_histories(bars).with_neighbours(label_columns, after=1)
    if drop_last:
        labelled = labelled.filter(~col("is_last"))
    return labelled.select("ticker", "date", "adj_close", "volume", "target", "is_last")


def moving_average_features(bars: Bars) -> DataFrame:
    """Number each ticker's bars and compute moving averages and trend features; null in warm-up."""
    return (
        as_histories(bars)
        .with_neighbours(mean_columns, WARM_UP_ROWS, place="place")
        .select("ticker", "place", "date", "adj_close", "ma5", "ma20")
        .withColumns(trend_columns())
    )


def daily_bar_features(bars: Bars) -> DataFrame:
    """Number each ticker's bars and compute their return, volatility, weekday and month."""
    same_day = same_day_columns()
    return (
        as_histories(bars)
        .with_neighbours(return_columns, before=1, place="place")
        .withColumns(same_day)
        .select("ticker", "place", "date", "price_change", *same_day)
    )


def with_window_features(bars: Bars, place: str | None = None) -> DataFrame:
    """Add all window-based columns to each bar. Spark prunes any that go unused.

    `place`, if given, names an extra column for the bar's row number within its ticker.
    """

    def build_columns(history: WindowSpec) -> dict[str, Column]:
        return {
            **label_columns(history),
            **mean_columns(history),
            **return_columns(history),
        }

    return as_histories(bars).with_neighbours(
        build_columns, WARM_UP_ROWS, after=1, place=place
    )


def with_features_and_label(bars: Bars) -> DataFrame:
    """Return the `feature_table` columns for all bars; `warmed_up` flags that table's rows."""
    features = with_window_features(bars).withColumns(
        {**trend_columns(), **same_day_columns()}
    )
    return features.select(*FEATURE_COLUMNS, "warmed_up")


def feature_table(bars: Bars, drop_last: bool = False) -> DataFrame:
    """Return the label and the nine unscaled features, starting at each ticker's 20th bar.

    A ticker's last bar has no known next price and is labelled 0; `drop_last` excludes it.
    """
    features = finalize_features(with_window_features(bars))
    if drop_last:
        features = features.filter(~col("is_last"))
    return features.select(*FEATURE_COLUMNS)
