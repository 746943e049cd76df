"""Validation rules and cleaning for raw price bars.

Only impossible bars are invalid. A jump in price or volume is a market event, so statistical
outliers are kept, as are distinct bars with the same ticker and date.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    floor,
    inline,
    lit,
    struct,
    when,
)

from candlewick.functions.columns import all_of
from candlewick.functions.dates import parse_date_prefix, parse_date
from candlewick.functions.numbers import is_finite
from candlewick.operators.reshape import repeat_rows
from candlewick.schemas import BAR_COLUMNS, BAR_VALUES


def is_present(column: str) -> Column:
    """Check that a raw column has a value. NaN and infinity count as missing."""
    return is_finite(col(column)) if column in BAR_VALUES else col(column).isNotNull()


def is_complete() -> Column:
    """Check that a raw bar has all eight values."""
    return all_of(is_present(column) for column in BAR_COLUMNS)


def is_positive(column: str) -> Column:
    """Check that a value is positive. Volume is measured in whole shares, so 0.5 fails."""
    return col(column) >= 1 if column == "volume" else col(column) > 0


def is_within_range(column: str) -> Column:
    """Check that a price is between the day's low and high."""
    return col(column).between(col("low"), col("high"))


def validation_rules() -> dict[str, Column]:
    """Return the conditions a raw bar must meet, in evaluation order, keyed by rejection reason.

    The adjusted close is exempt from the range check, since dividends move it below the low.
    """
    return {
        "missing": is_complete(),
        "bad_date": parse_date(col("date")).isNotNull(),
        "non_positive": all_of(is_positive(column) for column in BAR_VALUES),
        "low_above_high": col("low") <= col("high"),
        "outside_range": is_within_range("open") & is_within_range("close"),
    }


def is_valid() -> Column:
    """Check that a raw bar passes every validation rule."""
    return all_of(validation_rules().values())


def first_failed_rule() -> Column:
    """Return the name of the first rule a raw bar fails, or null if it passes all of them."""
    return coalesce(
        *[when(~condition, reason) for reason, condition in validation_rules().items()]
    )


def cast_bar_types(valid_df: DataFrame) -> DataFrame:
    """Parse the date of valid raw bars and round their volume down to whole shares."""
    return valid_df.withColumns(
        {"date": parse_date_prefix(col("date")), "volume": floor("volume")}
    )


def filter_valid_bars(raw_df: DataFrame) -> DataFrame:
    """Filter to valid bars and cast their types, keeping duplicates and extra columns."""
    return cast_bar_types(raw_df.filter(is_valid()))


def clean_bars(raw_df: DataFrame) -> DataFrame:
    """Filter to valid bars, deduplicate on the raw values and cast their types."""
    return cast_bar_types(raw_df.select(*BAR_COLUMNS).filter(is_valid()).distinct())


def count_occurrences(raw_df: DataFrame) -> DataFrame:
    """Return each distinct raw bar with its occurrence count in `copies`.

    Input that is already counted is returned unchanged, so several reports can share a shuffle.
    """
    if "copies" in raw_df.columns:
        return raw_df
    return raw_df.groupBy(*BAR_COLUMNS).agg(count("*").alias("copies"))


def rejected_bars(raw_df: DataFrame) -> DataFrame:
    """Return every raw row that `clean_bars` drops, with its rejection `reason`.

    For complete rows, the first occurrence is validated and the rest are rejected as `duplicate`.
    """
    copies = col("copies")
    failed_rule = col("breach")
    n_validated = when(failed_rule == "missing", copies).otherwise(1)
    reason_counts = array(
        struct(failed_rule.alias("reason"), n_validated.alias("n")),
        struct(lit("duplicate").alias("reason"), (copies - n_validated).alias("n")),
    )
    rejected_df = (
        count_occurrences(raw_df)
        .withColumn("breach", first_failed_rule())
        .select(*BAR_COLUMNS, inline(reason_counts))
        .filter(col("reason").isNotNull() & (col("n") > 0))
    )
    return repeat_rows(
        rejected_df, "n", raw_df.sparkSession.sparkContext.defaultParallelism
    )
