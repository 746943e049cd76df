"""Compute value frequencies and equal-width histograms."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    least,
    lit,
    map_from_entries,
    sequence,
    struct,
    try_divide,
    try_element_at,
    when,
)

from candlewick.operators.reshape import to_long_format
from candlewick.storage import materialize


def value_frequencies(
    rows: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Materialize the `count` of each non-null `value` per group and `column_name`.

    Prices, volumes and probabilities have many duplicate values, so multi-pass statistics are
    much cheaper to compute on this scratch table than on the original rows.
    """
    values = to_long_format(rows, columns, by).filter(col("value").isNotNull())
    return materialize(
        values.groupBy(*by, "column_name", "value").count(), "frequencies"
    )


def histograms(rows: DataFrame, columns: Sequence[str], n_bins: int) -> DataFrame:
    """Count each column's non-null values in `n_bins` equal-width bins from minimum to maximum.

    Bins are numbered from 1, empty bins are included, and the last bin contains the maximum. A
    constant column's range is padded by 0.5 on each side. A column with no values has no bins.
    """
    value = col("value")
    low = col("low")
    high = col("high")
    bin_number = col("bin")
    frequencies = value_frequencies(rows, columns)
    padding = when(F.min(value) == F.max(value), 0.5).otherwise(0.0)
    ranges = frequencies.groupBy("column_name").agg(
        (F.min(value) - padding).alias("low"), (F.max(value) + padding).alias("high")
    )
    bin_expr = least(
        floor(try_divide(n_bins * (value - low), high - low)) + 1, lit(n_bins)
    )
    # `ranges` has one row per column, and each collected list has at most `n_bins` entries.
    return (
        frequencies.join(broadcast(ranges), "column_name")
        .groupBy(*ranges.columns, bin_expr.cast("int").alias("bin"))
        .agg(F.sum("count").alias("count"))
        .groupBy(*ranges.columns)
        .agg(map_from_entries(collect_list(struct("bin", "count"))).alias("counts"))
        .withColumn("bin", explode(sequence(lit(1), lit(n_bins))))
        .select(
            "column_name",
            "bin",
            (low + (bin_number - 1) * (high - low) / n_bins).alias("bin_low"),
            (low + bin_number * (high - low) / n_bins).alias("bin_high"),
            coalesce(try_element_at("counts", bin_number), lit(0)).alias("n_rows"),
        )
    )
