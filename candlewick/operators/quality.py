"""Data quality reports for raw bars and the effect of each cleaning rule."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    greatest,
    lag,
    lit,
    rint,
    when,
)
from pyspark.sql.types import DoubleType, FloatType

from candlewick.functions.dates import parse_date_prefix
from candlewick.functions.numbers import is_finite
from candlewick.operators import cleaning
from candlewick.operators.features import WARM_UP_ROWS
from candlewick.operators.reshape import aggregate_to_rows
from candlewick.schemas import BAR_COLUMNS, BAR_VALUES

# Allows for a long weekend, from Thursday to the following Tuesday.
MAX_GAP_DAYS = 5


def _sum_or_zero(counts: Column | str) -> Column:
    return coalesce(F.sum(counts), lit(0))


def _evaluate_cleaning_rules(raw_df: DataFrame) -> tuple[DataFrame, dict[str, Column]]:
    """Return distinct raw bars with a `copies` count, and a cumulative pass predicate per rule."""
    rules = cleaning.validation_rules()
    failure_indices = [
        when(~predicate, index) for index, predicate in enumerate(rules.values())
    ]
    n_passed = coalesce(*failure_indices, lit(len(rules)))
    evaluated_df = cleaning.count_occurrences(raw_df).withColumn("passed", n_passed)
    return evaluated_df, {
        rule: col("passed") > index for index, rule in enumerate(rules)
    }


def _count_after_warm_up(n_clean: Column) -> Column:
    return greatest(n_clean - WARM_UP_ROWS, lit(0))


def dataset_summary(df: DataFrame, name: str) -> DataFrame:
    """Return a one-row summary of a dataset's row count, distinct ticker count and columns."""
    return df.agg(
        lit(name).alias("dataset"),
        count("*").alias("n_rows"),
        count_distinct("ticker").alias("n_tickers"),
        lit(len(df.columns)).alias("n_columns"),
        lit(",".join(df.columns)).alias("column_names"),
    )


def column_profile(df: DataFrame) -> DataFrame:
    """Return each column's data type and its counts of missing and present values."""
    row_specs = []
    for field in df.schema:
        value = col(field.name)
        is_float = isinstance(field.dataType, (DoubleType, FloatType))
        n_present = count_if(is_finite(value)) if is_float else count(value)
        row_specs.append(
            {
                "column_name": field.name,
                "data_type": field.dataType.simpleString(),
                "n_missing": count("*") - n_present,
                "n_present": n_present,
            }
        )
    return aggregate_to_rows(df, row_specs)


def duplicate_bars(raw_df: DataFrame) -> DataFrame:
    """Return complete raw bars that have duplicates, with the extra copies counted in `n_extra`."""
    counts_df = cleaning.count_occurrences(raw_df.filter(cleaning.is_complete()))
    copies = col("copies")
    return counts_df.filter(copies > 1).select(
        *BAR_COLUMNS, (copies - 1).alias("n_extra")
    )


def audit_bars(raw_df: DataFrame) -> DataFrame:
    """Count violations per check and column, among the rows that passed all earlier rules."""
    evaluated_df, passed = _evaluate_cleaning_rules(raw_df)
    copies = col("copies")
    is_complete = passed["missing"]
    has_date = passed["bad_date"]
    is_positive = passed["non_positive"]
    valid_range = passed["low_above_high"]
    counts = [
        *[
            ("missing", c, _sum_or_zero(when(~cleaning.is_present(c), copies)))
            for c in BAR_COLUMNS
        ],
        ("duplicate", "*", _sum_or_zero(when(is_complete, copies - 1))),
        ("bad_date", "date", count_if(is_complete & ~has_date)),
        (
            "fractional",
            "volume",
            count_if(has_date & (rint("volume") != col("volume"))),
        ),
        *[
            ("non_positive", c, count_if(has_date & ~cleaning.is_positive(c)))
            for c in BAR_VALUES
        ],
        ("low_above_high", "low", count_if(is_positive & ~valid_range)),
        (
            "outside_range",
            "open",
            count_if(valid_range & ~cleaning.is_within_range("open")),
        ),
        (
            "outside_range",
            "close",
            count_if(valid_range & ~cleaning.is_within_range("close")),
        ),
    ]
    return aggregate_to_rows(
        evaluated_df,
        [{"fault": check, "column_name": c, "n_rows": n} for check, c, n in counts],
    )


def cleaning_funnel(raw_df: DataFrame) -> DataFrame:
    """Count the rows retained and dropped at each stage from raw bars to feature rows."""
    evaluated_df, passed = _evaluate_cleaning_rules(raw_df)
    ticker_counts_df = (
        evaluated_df.groupBy("ticker")
        .agg(
            F.sum("copies").alias("raw"),
            F.sum(when(passed["missing"], col("copies"))).alias("complete"),
            count_if(passed["missing"]).alias("distinct"),
            count_if(passed["bad_date"]).alias("dated"),
            count_if(passed["non_positive"]).alias("positive"),
            count_if(passed["low_above_high"]).alias("valid_range"),
            count_if(passed["outside_range"]).alias("within_range"),
        )
        .withColumn("warmed_up", _count_after_warm_up(col("within_range")))
    )
    stages = ticker_counts_df.columns[1:]
    return aggregate_to_rows(
        ticker_counts_df,
        [
            {
                "stage_no": index,
                "stage": stage,
                "n_rows": _sum_or_zero(stage),
                "n_dropped": _sum_or_zero(stages[max(index - 1, 0)])
                - _sum_or_zero(stage),
            }
            for index, stage in enumerate(stages)
        ],
    )


def ticker_cleaning_summary(raw_df: DataFrame) -> DataFrame:
    """Return each ticker's row counts after cleaning and warm-up, and its clean date range."""
    n_raw = F.sum("copies")
    n_clean = count("clean_day")
    return (
        cleaning.count_occurrences(raw_df)
        .withColumn(
            "clean_day", when(cleaning.is_valid(), parse_date_prefix(col("date")))
        )
        .groupBy("ticker")
        .agg(
            n_raw.alias("n_raw"),
            n_clean.alias("n_clean"),
            _count_after_warm_up(n_clean).alias("n_features"),
            ((n_raw - n_clean) / n_raw).alias("dropped_share"),
            F.min("clean_day").alias("first_date"),
            F.max("clean_day").alias("last_date"),
        )
    )


def conflicting_bars(clean_df: DataFrame) -> DataFrame:
    """Find (ticker, date) keys with multiple clean bars, which distort labels and averages."""
    return (
        cleaning.count_occurrences(clean_df)
        .groupBy("ticker", "date")
        .agg(
            F.sum("copies").alias("n_rows"),
            count("*").alias("n_versions"),
            F.min("adj_close").alias("min_adj_close"),
            F.max("adj_close").alias("max_adj_close"),
        )
        .filter(col("n_rows") > 1)
    )


def history_gaps(bars_df: DataFrame, max_gap_days: int = MAX_GAP_DAYS) -> DataFrame:
    """Find date gaps in each ticker's typed bars. Labels and averages silently span these gaps.

    Bars are deduplicated by ticker and date first, so each window partition is bounded by the
    number of calendar days.
    """
    previous_date = lag("date").over(Window.partitionBy("ticker").orderBy("date"))
    return (
        bars_df.select("ticker", "date")
        .distinct()
        .select(
            "ticker", previous_date.alias("last_date"), col("date").alias("next_date")
        )
        .withColumn("n_days", datediff("next_date", "last_date"))
        .filter(col("n_days") > max_gap_days)
    )
