"""Upserts of new, late-arriving and corrected bars, and recomputation of affected features."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by

from candlewick.operators.cleaning import first_failed_rule, filter_valid_bars
from candlewick.operators.features import (
    WARM_UP_ROWS,
    finalize_features,
    with_window_features,
)
from candlewick.operators.histories import Histories
from candlewick.operators.hot_groups import salted_lookup_join
from candlewick.operators.ordered_groups import OrderedGroups
from candlewick.schemas import BAR_COLUMNS, BAR_ORDER, BAR_VALUES, FEATURE_COLUMNS

DAY_KEY = ["ticker", "date"]


def _deduplicate_by_day(bars_df: DataFrame) -> DataFrame:
    latest_values = [max_by(name, "update_id").alias(name) for name in BAR_VALUES]
    return bars_df.groupBy(*DAY_KEY).agg(
        *latest_values, F.max("update_id").alias("update_id")
    )


def get_latest_valid_updates(updates_df: DataFrame) -> DataFrame:
    """Return the latest valid raw update for each ticker and date, as a typed bar."""
    return _deduplicate_by_day(filter_valid_bars(updates_df))


def get_rejected_updates(updates_df: DataFrame) -> DataFrame:
    """Return the raw updates that fail validation, with the first failed rule in `reason`."""
    return updates_df.withColumn("reason", first_failed_rule()).filter(
        col("reason").isNotNull()
    )


def resolve_latest_bars(
    stored_df: DataFrame, latest_updates_df: DataFrame
) -> DataFrame:
    """For each updated ticker and date, return the bar that replaces all stored bars for that key.

    A stored bar with a higher `update_id` is retained, so applying update batches is idempotent
    and order-independent. Parquet predicate pushdown skips bars that were never updated.
    """
    prior_updates_df = stored_df.filter(col("update_id").isNotNull()).join(
        latest_updates_df, DAY_KEY, "left_semi"
    )
    return _deduplicate_by_day(prior_updates_df.unionByName(latest_updates_df))


def get_affected_days(bars_df: DataFrame, changed_df: DataFrame) -> DataFrame:
    """Return the days needed to recompute features after the days in `changed_df` are updated.

    `stale` flags days whose features may change: the changed day, the previous day (whose label
    depends on it), and days whose long moving average includes it. The remaining days provide
    window context. Each day has at least one bar, so a frame measured in days covers enough rows,
    and each ticker's window partition is bounded by the number of calendar days. Updates never
    delete a day, so `bars_df` may be the pre-update snapshot.
    """
    tickers_df = changed_df.select("ticker").distinct()
    days_df = (
        salted_lookup_join(
            bars_df.select(*DAY_KEY, "volume"), tickers_df, ["ticker"], "inner"
        )
        .select(*DAY_KEY, lit(False).alias("changed"))
        .unionByName(changed_df.select(*DAY_KEY, lit(True).alias("changed")))
        .groupBy(*DAY_KEY)
        .agg(F.max("changed").alias("changed"))
    )
    ticker_window = Window.partitionBy("ticker").orderBy("date")
    context_days = WARM_UP_ROWS + 1
    flags = {
        "stale": F.max("changed").over(ticker_window.rowsBetween(-WARM_UP_ROWS, 1)),
        "needed": F.max("changed").over(
            ticker_window.rowsBetween(-context_days, context_days)
        ),
    }
    return (
        days_df.withColumns(flags).filter("needed").select(*DAY_KEY, "changed", "stale")
    )


def get_affected_bars(
    stored_df: DataFrame, latest_df: DataFrame, days_df: DataFrame
) -> DataFrame:
    """Return the bars for the days from `get_affected_days`.

    On changed days, the bars from `resolve_latest_bars` replace the stored ones.
    """
    unchanged_days_df = days_df.filter(~col("changed")).drop("changed")
    unchanged_bars_df = salted_lookup_join(
        stored_df.select(*BAR_COLUMNS), unchanged_days_df, DAY_KEY, "inner"
    )
    return unchanged_bars_df.unionByName(
        latest_df.select(*BAR_COLUMNS, lit(True).alias("stale"))
    )


def recompute_stale_features(bars_df: DataFrame) -> DataFrame:
    """Recompute features for the stale bars from `get_affected_bars`."""
    groups = OrderedGroups.of(bars_df, ["ticker"], BAR_ORDER)
    recomputed_df = finalize_features(
        with_window_features(Histories.of(bars_df, groups))
    ).filter("stale")
    return recomputed_df.select(*FEATURE_COLUMNS)
