"""Running price and volume statistics per ticker.

All statistics derive from a fixed set of mergeable totals. Each message is a partial aggregate,
so a ticker's full history reduces to a single row. The backfill, the stream and the handoff
between them all resume from these state rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    lag,
    least,
    lit,
    max_by,
    row_number,
    try_divide,
    when,
)

from candlewick.functions.numbers import ratio_or_zero, fast_round
from candlewick.functions.signals import UP, direction_label
from candlewick.operators import metrics
from candlewick.operators.histories import Histories
from candlewick.operators.messages import decode_features, has_ticker
from candlewick.operators.ordered_groups import LAST, MAX, MIN, SUM, OrderedGroups
from candlewick.operators.reshape import union_all
from candlewick.schemas import DOUBLE, LONG, TEXT, make_schema

# Minimum number of prices required to report a ticker's statistics.
MIN_POINTS = 5

# A trend within this tolerance of 1 is considered flat and is not labelled UP.
FLAT_TOLERANCE = 1e-12

# Decimal places of the published statistics.
PRICE_PLACES = 6
VOLUME_PLACES = 2
TREND_PLACES = 4

INPUT_FIELDS = ("ticker", "date", "adj_close", "volume")

TOTALS = make_schema(
    ticker=TEXT,
    seq=LONG,
    date=TEXT,
    data_points=LONG,
    price_sum=DOUBLE,
    min_price=DOUBLE,
    max_price=DOUBLE,
    last_price=DOUBLE,
    n_volumes=LONG,
    volume_sum=DOUBLE,
)
_AGGREGATES = {
    "data_points": SUM,
    "price_sum": SUM,
    "min_price": MIN,
    "max_price": MAX,
    "last_price": LAST,
    "n_volumes": SUM,
    "volume_sum": SUM,
}

TREND_STATE = make_schema(ticker=TEXT, seq=LONG, trend_label=TEXT, change_no=LONG)


def message_totals(decoded_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Map each message with a ticker to partial totals, counting prices and volumes separately."""
    price = col("adj_close")
    volume = col("volume")
    return decoded_df.filter(has_ticker()).select(
        "ticker",
        "seq",
        "date",
        price.isNotNull().cast("long").alias("data_points"),
        *[
            price.alias(name)
            for name in ("price_sum", "min_price", "max_price", "last_price")
        ],
        volume.isNotNull().cast("long").alias("n_volumes"),
        volume.alias("volume_sum"),
        *keep,
    )


def merge_totals(totals_df: DataFrame) -> DataFrame:
    """Merge totals into one row per ticker, with the `seq` and `date` of its latest message."""
    seq = col("seq")
    return totals_df.groupBy("ticker").agg(
        F.max(seq).alias("seq"),
        max_by("date", seq).alias("date"),
        *[
            agg.in_any_order(col(name), seq).alias(name)
            for name, agg in _AGGREGATES.items()
        ],
    )


def group_in_arrival_order(messages_df: DataFrame) -> OrderedGroups:
    """Build a plan for processing each ticker's messages in `seq` order."""
    return OrderedGroups.of(messages_df, ["ticker"], ["seq"], sample_on="seq")


def _union_with_state(state_df: DataFrame | None, df: DataFrame) -> DataFrame:
    """Add any state rows with a null `seq`, so they sort before their ticker's messages."""
    return df if state_df is None else union_all([df, state_df.drop("seq")])


def running_totals(
    totals_df: DataFrame, state_df: DataFrame | None = None
) -> DataFrame:
    """Compute per-ticker running totals up to and including each message.

    `state_df` holds one row of totals per ticker, covering all earlier messages.
    """
    running_df = group_in_arrival_order(totals_df).running(
        _union_with_state(state_df, totals_df), _AGGREGATES
    )
    return running_df.filter(col("seq").isNotNull())


def has_min_points(min_points: int = MIN_POINTS) -> Column:
    """Build a predicate for totals that cover enough prices to be reported."""
    return col("data_points") >= min_points


def get_warm_up_messages(
    totals_df: DataFrame, state_df: DataFrame | None = None
) -> DataFrame:
    """Return the messages that arrive before their ticker has enough prices to be reported.

    Only a ticker's first few priced messages and those without a price can qualify. Spark filters
    out the rest before the shuffle.
    """
    has_price = col("data_points") > 0
    price_rank = row_number().over(Window.partitionBy("ticker").orderBy("seq"))
    priced_df = totals_df.filter(has_price)
    unpriced_df = totals_df.filter(~has_price)
    first_priced_df = priced_df.withColumn("price_no", price_rank).filter(
        col("price_no") <= MIN_POINTS
    )
    candidates_df = _union_with_state(
        state_df, unpriced_df.unionByName(first_priced_df.drop("price_no"))
    )
    counts_df = group_in_arrival_order(unpriced_df).running(
        candidates_df, {"data_points": SUM}
    )
    return counts_df.filter(col("seq").isNotNull() & ~has_min_points()).drop(
        *_AGGREGATES
    )


def statistics(
    totals_df: DataFrame, min_points: int = MIN_POINTS, keep: Sequence[str] = ()
) -> DataFrame:
    """Compute the published statistics for each row of totals that has completed warm-up.

    `trend` is the ratio of the last price to the mean price. It is labelled before rounding.
    """
    min_price = col("min_price")
    max_price = col("max_price")
    # Clamp to [min, max] so floating-point error cannot shift the mean of a constant price.
    mean_price = least(
        greatest(try_divide("price_sum", "data_points"), min_price), max_price
    )
    trend = when(mean_price > 0, col("last_price") / mean_price).otherwise(1.0)
    mean_volume = ratio_or_zero(col("volume_sum"), col("n_volumes"))
    return totals_df.filter(has_min_points(min_points)).select(
        "seq",
        "ticker",
        "date",
        fast_round(mean_price, PRICE_PLACES).alias("avg_price"),
        fast_round(min_price, PRICE_PLACES).alias("min_price"),
        fast_round(max_price, PRICE_PLACES).alias("max_price"),
        fast_round(mean_volume, VOLUME_PLACES).alias("avg_volume"),
        fast_round(trend, TREND_PLACES).alias("trend"),
        direction_label(trend - 1 > FLAT_TOLERANCE).alias("trend_label"),
        "data_points",
        *keep,
    )


def running_statistics(
    messages_df: DataFrame, min_points: int = MIN_POINTS, keep: Sequence[str] = ()
) -> DataFrame:
    """Compute statistics as of each stored feature message, retaining the `keep` payload fields."""
    totals_df = message_totals(
        decode_features(messages_df, [*INPUT_FIELDS, *keep]), keep
    )
    groups = group_in_arrival_order(totals_df)
    return statistics(
        groups.running(groups.settled(totals_df), _AGGREGATES), min_points, keep
    )


def trend_changes(stats_df: DataFrame, state_df: DataFrame | None = None) -> DataFrame:
    """Return the rows where the trend label changes, numbered per ticker in `change_no`.

    `state_df` holds each ticker's last label and change count prior to these rows.
    """
    labels_df = stats_df.select(
        "seq", "ticker", "date", "trend_label", "data_points", lit(0).alias("change_no")
    )
    groups = group_in_arrival_order(labels_df)
    flagged_df = Histories.of(
        _union_with_state(state_df, labels_df), groups
    ).with_neighbours(
        lambda window: {
            "turned": lag("trend_label").over(window) != col("trend_label")
        },
        before=1,
    )
    increments_df = flagged_df.filter(col("turned") | col("seq").isNull()).withColumn(
        "change_no", when(col("turned"), 1).otherwise(col("change_no")).cast("long")
    )
    return (
        groups.running(increments_df, {"change_no": SUM})
        .filter(col("turned"))
        .drop("turned")
    )


def next_trend_state(
    state_df: DataFrame, stats_df: DataFrame, changes_df: DataFrame
) -> DataFrame:
    """Compute the state that `trend_changes` needs to resume after these statistics and changes."""
    combined_df = union_all(
        [state_df, stats_df.select("ticker", "seq", "trend_label"), changes_df]
    )
    return combined_df.groupBy("ticker").agg(
        F.max("seq").alias("seq"),
        direction_label(max_by(col("trend_label") == UP, "seq")).alias("trend_label"),
        coalesce(F.max("change_no"), lit(0)).alias("change_no"),
    )


def trend_label_accuracy(messages_df: DataFrame) -> DataFrame:
    """Compute each trend label's accuracy against `target`, as a baseline for the model."""
    return (
        running_statistics(messages_df, keep=["target"])
        .filter((col("target") == 0) | (col("target") == 1))
        .withColumn("prediction", (col("trend_label") == UP).cast("int"))
        .groupBy("trend_label")
        .agg(
            count("*").alias("n_judged"),
            metrics.count_correct("target").alias("n_correct"),
            metrics.accuracy("target").alias("accuracy"),
        )
    )
