"""Compute features incrementally for new bars, using only each ticker's recent history."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    dense_rank,
    desc,
    lit,
    min_by,
    row_number,
)

from candlewick.functions.dates import parse_date_prefix
from candlewick.operators import features
from candlewick.operators.cleaning import (
    clean_bars,
    first_failed_rule,
    is_valid,
    filter_valid_bars,
)
from candlewick.operators.hot_groups import find_hot_groups
from candlewick.schemas import BAR_COLUMNS, BAR_ORDER, BAR_VALUES, MODEL_FEATURES


def clean_recent_bars(raw_bars: DataFrame) -> DataFrame:
    """Clean enough bars for `get_recent_bars` without shuffling every ticker's full history.

    Non-hot tickers are filtered to their latest dates before deduplication. A hot ticker's latest
    dates may hold most of its rows, so it is cleaned in full, which spreads the work across tasks.
    """
    hot_groups = find_hot_groups(raw_bars, ["ticker"])
    is_hot = lit(False) if hot_groups is None else hot_groups.contains
    window = Window.partitionBy("ticker").orderBy(parse_date_prefix(col("date")).desc())
    ranked = raw_bars.filter(~is_hot & is_valid()).withColumn(
        "age", dense_rank().over(window)
    )
    latest = ranked.filter(col("age") <= features.WARM_UP_ROWS).drop("age")
    return clean_bars(latest.unionByName(raw_bars.filter(is_hot)))


def get_recent_bars(bars: DataFrame) -> DataFrame:
    """Return each ticker's latest bars, enough to compute the next bar's long moving average.

    Spark applies the limit before the shuffle, so long histories are never shuffled in full.
    """
    window = Window.partitionBy("ticker").orderBy(*map(desc, BAR_ORDER))
    ranked = bars.select(*BAR_COLUMNS, row_number().over(window).alias("age"))
    return ranked.filter(col("age") <= features.WARM_UP_ROWS).drop("age")


def append_new_bars(recent_bars: DataFrame, updates: DataFrame) -> DataFrame:
    """Append each valid update dated after all of its ticker's existing bars and earlier updates.

    Accepted updates keep their `update_id`. Only the first update per ticker and date can be
    accepted, so updates are deduplicated first. This bounds each window partition by the number
    of dates.
    """
    first_updates = (
        filter_valid_bars(updates)
        .groupBy("ticker", "date")
        .agg(
            *[min_by(name, "update_id").alias(name) for name in BAR_VALUES],
            F.min("update_id").alias("update_id"),
        )
    )
    preceding_window = (
        Window.partitionBy("ticker")
        .orderBy(asc_nulls_first("update_id"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    max_date = col("reached")
    return (
        recent_bars.unionByName(first_updates, allowMissingColumns=True)
        .withColumn("reached", F.max("date").over(preceding_window))
        .filter(
            col("update_id").isNull() | max_date.isNull() | (col("date") > max_date)
        )
        .drop("reached")
    )


def compute_new_bar_features(combined_bars: DataFrame) -> DataFrame:
    """Compute model features for updates accepted by `append_new_bars` that are past warm-up."""
    window = Window.partitionBy("ticker").orderBy(*BAR_ORDER)
    windowed = combined_bars.withColumns(
        {**features.mean_columns(window), **features.return_columns(window)}
    )
    return (
        features.finalize_features(windowed)
        .filter(col("update_id").isNotNull())
        .select("update_id", "ticker", "date", *MODEL_FEATURES)
    )


def get_unaccepted_updates(updates: DataFrame, combined_bars: DataFrame) -> DataFrame:
    """Return the raw updates rejected by `append_new_bars`, with a `reason` column."""
    accepted_ids = combined_bars.select("update_id").dropna()
    reason = coalesce(first_failed_rule(), lit("not_a_new_day"))
    return updates.join(accepted_ids, "update_id", "left_anti").withColumn(
        "reason", reason
    )
