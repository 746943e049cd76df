"""Exploratory statistics for bars and unscaled features."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    format_string,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    when,
    xxhash64,
    year,
)

from candlewick.functions.numbers import percent
from candlewick.operators.features import with_window_features
from candlewick.operators.histograms import histograms
from candlewick.operators.histories import Bars

PRICE_VOLUME_BINS = 150

# A HyperLogLog sketch with 2**14 registers has a typical relative error of 0.8%.
_SKETCH_BITS = 14


def _with_class_percent(counts: DataFrame) -> DataFrame:
    def stage_percent(scale: int) -> Column:
        return percent(
            col("n_rows"), F.sum("n_rows").over(Window.partitionBy("stage")), scale
        )

    percentage = when(col("stage") == "labelled", stage_percent(2)).otherwise(
        stage_percent(1)
    )
    return counts.withColumn("percent", percentage)


def class_balance(df: DataFrame, stage: str = "features") -> DataFrame:
    """Compute the count and percentage of each label for the `features` or `labelled` stage."""
    with_stage = df.withColumn("stage", lit(stage))
    counts = with_stage.groupBy("stage", "target").agg(count("*").alias("n_rows"))
    return _with_class_percent(counts).drop("stage")


def class_balance_by_stage(bars: Bars) -> DataFrame:
    """Compute the class balance of all `labelled` bars and of the `features` left after warm-up."""
    stages = when(col("warmed_up"), lit(["labelled", "features"])).otherwise(
        lit(["labelled"])
    )
    df = with_window_features(bars).withColumn("stage", explode(stages))
    return _with_class_percent(
        df.groupBy("stage", "target").agg(count("*").alias("n_rows"))
    )


def price_volume_histograms(
    features: DataFrame, bins: int = PRICE_VOLUME_BINS
) -> DataFrame:
    """Compute histograms of adjusted close price and volume."""
    return histograms(features, ["adj_close", "volume"], bins)


def records_per_year(df: DataFrame) -> DataFrame:
    """Count the rows in each calendar year."""
    return df.groupBy(year("date").alias("year")).agg(count("*").alias("n_rows"))


def most_frequent_ticker(df: DataFrame) -> DataFrame:
    """Return the ticker with the most rows and its `n_rows`, breaking ties by ascending ticker."""
    counts = df.groupBy("ticker").agg(count("*").alias("n_rows"))
    return counts.orderBy(desc("n_rows"), "ticker").limit(1)


def is_most_frequent_ticker(df: DataFrame) -> Column:
    """Return a predicate that matches the most frequent ticker.

    The ticker is collected eagerly so the filter can be pushed down to the scan.
    """
    return col("ticker").isin(
        [row.ticker for row in most_frequent_ticker(df).collect()]
    )


def price_series(df: DataFrame) -> DataFrame:
    """Select the columns needed for a price and volume chart."""
    return df.select("ticker", "date", "adj_close", "volume")


def approx_tickers_per_year(df: DataFrame) -> DataFrame:
    """Compute exact row counts and approximate distinct ticker counts per year and overall (`all`).

    The overall estimate merges the yearly sketches, so the input is scanned only once.
    """
    yearly = df.groupBy(format_string("%04d", year("date")).alias("period")).agg(
        count("*").alias("n_rows"),
        hll_sketch_agg(xxhash64("ticker"), _SKETCH_BITS).alias("sketch"),
    )
    overall = yearly.agg(
        lit("all").alias("period"),
        coalesce(F.sum("n_rows"), lit(0)).alias("n_rows"),
        hll_union_agg("sketch").alias("sketch"),
    )
    return yearly.unionByName(overall).select(
        "period", "n_rows", hll_sketch_estimate("sketch").alias("n_tickers")
    )
