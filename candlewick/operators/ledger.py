"""Settle predictions against new, late-arriving and corrected bars."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lead, lit, struct, when

from candlewick.operators.hot_groups import salted_lookup_join
from candlewick.operators.outcomes import (
    daily_prices,
    next_day_move_columns,
    trading_day_window,
)
from candlewick.operators.reshape import union_all
from candlewick.operators.updates import DAY_KEY
from candlewick.schemas import DATE, DOUBLE, INT, LONG, TEXT, make_schema

# Per-day state needed for settlement. `first_outcome` is the outcome before any updates.
TRADING_DAY = make_schema(
    ticker=TEXT,
    date=DATE,
    first_price=DOUBLE,
    price=DOUBLE,
    update_id=LONG,
    first_outcome=INT,
)
PREDICTION_COLUMNS = ["seq", "ticker", "date", "prediction"]
LEDGER_ROW = make_schema(
    seq=LONG,
    ticker=TEXT,
    date=DATE,
    prediction=INT,
    outcome=INT,
    status=TEXT,
    change=TEXT,
)


def build_initial_trading_days(bars: DataFrame) -> DataFrame:
    """Build the ledger's initial trading-day state from typed bars."""
    return daily_prices(bars).withColumns(
        {
            "update_id": lit(None).cast("long"),
            "first_outcome": next_day_move_columns()["outcome"],
        }
    )


def update_trading_days(days: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert deduplicated updates into the trading days and recompute each day's `outcome`.

    `is_updated` flags days that received an update, and `is_reopened` flags days whose outcome
    may have changed. The highest `update_id` takes precedence, regardless of arrival order.
    """
    prices = [col("adj_close").alias(name) for name in ("first_price", "price")]
    incoming = updates.select(
        *DAY_KEY, *prices, "update_id", lit(True).alias("is_updated")
    )
    latest = F.max(struct("update_id", "first_price", "price"))
    # Rows per ticker are bounded by the number of dates, so the merge and the window can share
    # one shuffle and sort.
    merged = (
        union_all([days.withColumn("is_updated", lit(False)), incoming])
        .repartition("ticker")
        .groupBy(*DAY_KEY)
        .agg(
            latest.alias("newest"),
            *[F.max(c).alias(c) for c in ("first_outcome", "is_updated")]
        )
        .select("*", "newest.*")
    )
    is_reopened = col("is_updated") | lead("is_updated", 1, False).over(
        trading_day_window()
    )
    derived_columns = {
        "outcome": next_day_move_columns()["outcome"],
        "is_reopened": is_reopened,
    }
    return merged.withColumns(derived_columns).drop("newest")


def settle_predictions(predictions: DataFrame, days: DataFrame) -> DataFrame:
    """Build one ledger row per prediction from the `update_trading_days` output for its ticker.

    `status` is `unusable` if the ticker, date or prediction is null, `unmatched` if that day has
    no bar, `pending` if there is no later bar, and otherwise `right` or `wrong`. `change` records
    whether updates have `settled` a previously unknown outcome or `revised` a known one.
    """
    lookup = days.select(
        *DAY_KEY, "outcome", "first_outcome", lit(True).alias("is_matched")
    )
    prediction, outcome, first_outcome = map(
        col, ("prediction", "outcome", "first_outcome")
    )
    status = (
        when(isnull("ticker") | isnull("date") | prediction.isNull(), "unusable")
        .when(isnull("is_matched"), "unmatched")
        .when(outcome.isNull(), "pending")
        .when(prediction == outcome, "right")
        .otherwise("wrong")
    )
    change = (
        when(first_outcome.isNull() & outcome.isNotNull(), "settled")
        .when(first_outcome != outcome, "revised")
        .otherwise("none")
    )
    joined = salted_lookup_join(
        predictions.select(PREDICTION_COLUMNS), lookup, DAY_KEY, "left", sample_on="seq"
    )
    return joined.select(
        *PREDICTION_COLUMNS, outcome, status.alias("status"), change.alias("change")
    )
