"""Count outliers using interquartile range (IQR) fences. No rows are removed.

Exact quartiles interpolate linearly between the two nearest ranks. Spark's `percentile` would
collect all values in one task, so large groups are ranked by a distributed sort instead.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    count_if,
    floor,
    greatest,
    percentile_approx,
    row_number,
    when,
)

from candlewick.functions.columns import named_struct
from candlewick.functions.numbers import percent
from candlewick.operators.histograms import value_frequencies
from candlewick.operators.histories import Bars, as_histories
from candlewick.operators.ordered_groups import SUM, OrderedGroups
from candlewick.operators.reshape import aggregate_to_rows, to_long_format
from candlewick.schemas import BAR_VALUES

QUARTILES = {"q1": 0.25, "q3": 0.75}

# Distance from each quartile to its fence, as a multiple of the IQR.
FENCE_WIDTH = 1.5

# Values within this tolerance of a fence are not outliers.
FENCE_TOLERANCE = 1e-9


def _fences(q1: Column, q3: Column, iqr_factor: float) -> dict[str, Column]:
    margin = iqr_factor * (q3 - q1)
    return {"lower_fence": q1 - margin, "upper_fence": q3 + margin}


def _is_outlier(value: Column, lower_fence: Column, upper_fence: Column) -> Column:
    return greatest(lower_fence - value, value - upper_fence) > FENCE_TOLERANCE


def _quartiles(value_at_rank: Callable[[Column], Column]) -> dict[str, Column]:
    """Build quartile expressions for `n_rows` values, given a lookup function by 0-based rank."""
    quartiles = {}
    for name, quantile in QUARTILES.items():
        position = quantile * (col("n_rows") - 1)
        lower = value_at_rank(floor(position))
        upper = value_at_rank(ceil(position))
        quartiles[name] = lower + (position - floor(position)) * (upper - lower)
    return quartiles


def _iqr_outliers_for_large_groups(
    df: DataFrame, group_cols: Sequence[str], columns: Sequence[str], iqr_factor: float
) -> DataFrame:
    """Compute fences and outlier counts from value frequencies, for groups of any size.

    One row per group and column is broadcast, so callers must pass a bounded number of groups.
    """
    keys = [*group_cols, "column_name"]
    value = col("value")
    frequencies = value_frequencies(df, columns, group_cols)
    group_sizes = frequencies.groupBy(*keys).agg(F.sum("count").alias("n_rows"))
    quartiles = _quartiles(lambda rank: F.min(when(col("n_up_to") > rank, value)))
    fences = _fences(col("q1"), col("q3"), iqr_factor)
    group_stats = (
        OrderedGroups.of(frequencies, keys, ["value"])
        .running(frequencies.withColumnRenamed("count", "n_up_to"), {"n_up_to": SUM})
        .join(broadcast(group_sizes), keys)
        .groupBy(*keys, "n_rows")
        .agg(*[quartile.alias(name) for name, quartile in quartiles.items()])
        .withColumns(fences)
    )
    outlier_count = when(_is_outlier(value, *map(col, fences)), col("count")).otherwise(
        0
    )
    return (
        frequencies.join(broadcast(group_stats), keys)
        .groupBy(*group_stats.columns)
        .agg(F.sum(outlier_count).alias("n_outliers"))
    )


def _iqr_outliers_for_small_groups(
    df: DataFrame, group_cols: Sequence[str], columns: Sequence[str], iqr_factor: float
) -> DataFrame:
    """Compute quartiles and outlier counts for any number of groups, using a spillable window."""
    keys = [*group_cols, "column_name"]
    value = col("value")
    window = Window.partitionBy(*keys).orderBy(value)
    frame = window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    rank_cols = {
        "rank": row_number().over(window) - 1,
        "n_rows": count("*").over(frame),
    }
    quartiles = _quartiles(
        lambda rank: F.max(when(col("rank") == rank, value)).over(frame)
    )
    is_outlier = _is_outlier(value, **_fences(col("q1"), col("q3"), iqr_factor))
    return (
        to_long_format(df, columns, keep=group_cols)
        .withColumns(rank_cols)
        .withColumns(quartiles)
        .groupBy(*keys, "n_rows", *QUARTILES)
        .agg(count_if(is_outlier).alias("n_outliers"))
    )


def iqr_outliers(
    df: DataFrame, columns: Sequence[str] = BAR_VALUES, iqr_factor: float = FENCE_WIDTH
) -> DataFrame:
    """Compute exact quartiles, fences, and the outlier count and percentage for each column."""
    return (
        _iqr_outliers_for_large_groups(df, [], columns, iqr_factor)
        .withColumn("percent", percent(col("n_outliers"), col("n_rows"), 1))
        .drop("n_rows")
    )


def iqr_outliers_by_ticker(
    bars: Bars, columns: Sequence[str] = BAR_VALUES, iqr_factor: float = FENCE_WIDTH
) -> DataFrame:
    """Compute exact quartiles and outlier counts per ticker and column."""
    histories = as_histories(bars)
    group_cols = ["ticker"]
    counts = _iqr_outliers_for_small_groups(
        histories.ordinary, group_cols, columns, iqr_factor
    )
    if histories.hot is not None:
        hot_counts = _iqr_outliers_for_large_groups(
            histories.hot, group_cols, columns, iqr_factor
        )
        counts = counts.union(hot_counts.select(counts.columns))
    return counts


def approx_iqr_outliers(
    df: DataFrame,
    columns: Sequence[str] = BAR_VALUES,
    iqr_factor: float = FENCE_WIDTH,
    rank_error: float = 0.001,
) -> DataFrame:
    """Approximate `iqr_outliers` using quartiles with relative rank error at most `rank_error`.

    No values are shuffled, and the counts are exact for the reported fences.
    """
    probs = list(QUARTILES.values())
    accuracy = int(2 / rank_error)
    sketches = {
        c: percentile_approx(col(c).cast("double"), probs, accuracy) for c in columns
    }
    column_stats = []
    for name in columns:
        q1, q3 = (col("sketched")[name][i] for i in range(len(probs)))
        fences = _fences(q1, q3, iqr_factor)
        column_stats.append(
            {
                "column_name": name,
                "n_rows": count(name),
                **{
                    k: F.max(stat) for k, stat in {"q1": q1, "q3": q3, **fences}.items()
                },
                "n_outliers": count_if(_is_outlier(col(name), **fences)),
            }
        )
    with_quartiles = df.withColumn(
        "sketched", df.select(named_struct(**sketches)).scalar()
    )
    return aggregate_to_rows(with_quartiles, column_stats).filter(col("n_rows") > 0)
