"""Data quality, cleaning and update queries on raw daily bars."""

from pyspark.sql import DataFrame, SparkSession

from candlewick.operators import cleaning, correlations, outliers, profiling, quality
from candlewick.operators.histories import Histories
from candlewick.operators.reshape import union_all
from candlewick.plans.maintain import BarStore
from candlewick.queries.market_data import load, location
from candlewick.sources.outputs import save_table
from candlewick.storage import scratch_folder


def _load_raw_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "daily_bars")


def clean_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return complete, valid, deduplicated bars cast to their target types."""
    return cleaning.clean_bars(_load_raw_bars(spark, data_dir))


def bar_histories(spark: SparkSession, data_dir: str) -> Histories:
    """Return the clean bars prepared for per-ticker window operations."""
    return Histories.of_raw_bars(_load_raw_bars(spark, data_dir))


def rejected_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return the quarantine table of rejected bars, each with the rule it failed."""
    rejected = cleaning.rejected_bars(_load_raw_bars(spark, data_dir))
    return save_table(rejected, scratch_folder(spark, "quarantine"), "rejected")


def audit_daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count data quality violations in the raw bars by type and column."""
    return quality.audit_bars(_load_raw_bars(spark, data_dir))


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the rows, tickers and stored columns of the raw bars and the feature dataset."""
    return union_all(
        quality.dataset_summary(spark.read.parquet(location(data_dir, table)), table)
        for table in ("daily_bars", "feature_rows")
    )


def bar_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the stored data type and missing values of each raw bar column."""
    return quality.column_profile(spark.read.parquet(location(data_dir, "daily_bars")))


def duplicate_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw bars that occur more than once."""
    return quality.duplicate_bars(_load_raw_bars(spark, data_dir))


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows remaining after each cleaning stage and after the feature warm-up."""
    return quality.cleaning_funnel(_load_raw_bars(spark, data_dir))


def ticker_cleaning_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the rows retained per ticker after cleaning, to help identify bad sources."""
    return quality.ticker_cleaning_summary(_load_raw_bars(spark, data_dir))


def conflicting_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find (ticker, date) keys that still have multiple bars after cleaning."""
    return quality.conflicting_bars(clean_bars(spark, data_dir))


def history_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of more than five days between a ticker's valid bars."""
    return quality.history_gaps(
        cleaning.filter_valid_bars(_load_raw_bars(spark, data_dir))
    )


def iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count outliers per price and volume column using exact quartiles over all clean bars."""
    return outliers.iqr_outliers(clean_bars(spark, data_dir))


def iqr_outliers_by_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report outliers using exact per-ticker quartiles."""
    return outliers.iqr_outliers_by_ticker(bar_histories(spark, data_dir))


def approx_iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count outliers per price and volume column using approximate quartiles."""
    return outliers.approx_iqr_outliers(clean_bars(spark, data_dir))


def raw_price_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate bar columns with the adjusted close to identify redundant columns."""
    return correlations.raw_price_correlations(clean_bars(spark, data_dir))


def approx_tickers_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct tickers with valid bars, per year and overall."""
    return profiling.approx_tickers_per_year(clean_bars(spark, data_dir))


def merge_bar_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the bar updates into the stored clean bars and return the merged table."""
    store = BarStore(spark, scratch_folder(spark, "bar-store"))
    store.load_bars(_load_raw_bars(spark, data_dir))
    store.merge_updates(load(spark, data_dir, "bar_updates"), "bar_updates")
    return store.bars.read()


def refresh_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored feature table after an incremental refresh with the bar updates."""
    store = BarStore(spark, scratch_folder(spark, "bar-store"))
    skew_plan = store.load_bars(_load_raw_bars(spark, data_dir))
    store.build_features(skew_plan)
    store.refresh(load(spark, data_dir, "bar_updates"), "bar_updates")
    return store.features.read()
