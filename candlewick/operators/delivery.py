"""Delivery metrics for the feature topic: duplicate, late and skipped messages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, inline, lit, when

from candlewick.functions.columns import named_struct
from candlewick.functions.dates import parse_date
from candlewick.operators.messages import decode_features, has_features, has_ticker
from candlewick.operators.ordered_groups import MAX
from candlewick.operators.reshape import union_all
from candlewick.operators.running_stats import (
    group_in_arrival_order,
    message_totals,
    get_warm_up_messages,
)
from candlewick.schemas import FEATURE_COLUMNS, LONG, TEXT, make_schema

SKIPPED_MESSAGE_SCHEMA = make_schema(seq=LONG, consumer=TEXT, reason=TEXT, payload=TEXT)
MESSAGE_COUNTS_SCHEMA = make_schema(
    n_read=LONG, n_corrupt=LONG, n_scored=LONG, n_stats=LONG
)


def delivery_audit(messages: DataFrame) -> DataFrame:
    """Count duplicate, undated and out-of-order feature messages per ticker."""
    day = col("day")
    latest_day = col("newest_day")
    dated = (
        decode_features(messages)
        .filter(has_ticker())
        .select("seq", *FEATURE_COLUMNS, parse_date(col("date")).alias("day"))
        .withColumn("newest_day", day)
    )
    ticker_groups = group_in_arrival_order(dated)
    counts_by_content = (
        ticker_groups.running(ticker_groups.settled(dated), {"newest_day": MAX})
        .groupBy(*FEATURE_COLUMNS)
        .agg(
            count("*").alias("copies"),
            count_if(day.isNull()).alias("n_undated"),
            count_if(day < latest_day).alias("n_late"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
        )
    )
    return counts_by_content.groupBy("ticker").agg(
        F.sum("copies").alias("n_messages"),
        F.sum(col("copies") - 1).alias("n_repeated"),
        F.sum("n_undated").alias("n_undated"),
        F.sum("n_late").alias("n_late"),
        F.min("first_seq").alias("first_seq"),
        F.max("last_seq").alias("last_seq"),
    )


def skipped_messages(
    decoded: DataFrame, prior_totals: DataFrame | None = None
) -> DataFrame:
    """Return one row per skipped message and consumer, with the first matching `reason`.

    `prior_totals` holds each ticker's totals before these messages.
    """
    corrupt = when(col("corrupt"), "corrupt")
    skip_reasons = array(
        named_struct(
            consumer="scoring", reason=corrupt.when(~has_features(), "missing_feature")
        ),
        named_struct(
            consumer="statistics", reason=corrupt.when(~has_ticker(), "no_ticker")
        ),
    )
    checked = decoded.select("seq", inline(skip_reasons), "payload")
    warm_up = get_warm_up_messages(
        message_totals(decoded, keep=["payload"]), prior_totals
    ).select(
        "seq",
        lit("statistics").alias("consumer"),
        lit("warm_up").alias("reason"),
        "payload",
    )
    return checked.filter(col("reason").isNotNull()).unionByName(warm_up)


def count_messages(
    decoded: DataFrame, prior_totals: DataFrame, prior_counts: DataFrame
) -> DataFrame:
    """Return one row of cumulative message counts: read, corrupt, scored and with statistics.

    `prior_totals` (per ticker) and `prior_counts` hold the state before these messages.
    """
    batch_counts = decoded.agg(
        count("*").alias("n_read"),
        count_if("corrupt").alias("n_corrupt"),
        count_if(has_features()).alias("n_scored"),
        count_if(has_ticker()).alias("n_stats"),
    )
    warm_up_adjustment = get_warm_up_messages(
        message_totals(decoded), prior_totals
    ).agg((-count("*")).alias("n_stats"))
    return union_all([batch_counts, warm_up_adjustment, prior_counts]).agg(
        *[F.sum(name).alias(name) for name in MESSAGE_COUNTS_SCHEMA.names]
    )
