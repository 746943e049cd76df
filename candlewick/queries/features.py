"""Labelling, feature engineering, profiling and scaling queries on the daily bars."""

from pyspark.sql import DataFrame, SparkSession

from candlewick.operators import correlations, features, profiling
from candlewick.operators.histories import Histories
from candlewick.operators.scaling import fit_ranges
from candlewick.plans.prepare import scale_and_save_ranges
from candlewick.plans.profile import profile_features, profile_metrics
from candlewick.queries.bars import bar_histories, clean_bars
from candlewick.queries.market_data import load
from candlewick.sources.feature_dataset import RANGES
from candlewick.sources.outputs import VersionedOutput, save_table
from candlewick.storage import materialize, scratch_folder


def next_day_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each clean bar by whether its ticker's next adjusted close is higher."""
    return features.next_day_labels(bar_histories(spark, data_dir))


def moving_average_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 5-row and 20-row moving averages, their spread and the price-to-average ratios."""
    return features.moving_average_features(bar_histories(spark, data_dir))


def daily_bar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the return, intraday volatility, weekday and month for each clean bar."""
    return features.daily_bar_features(bar_histories(spark, data_dir))


def unscaled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the labelled feature table in original units."""
    return features.feature_table(bar_histories(spark, data_dir))


def features_with_known_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build unscaled features without each ticker's last bar, whose label is a placeholder 0."""
    return features.feature_table(bar_histories(spark, data_dir), drop_last=True)


def fit_feature_scaler(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save and return the min-max ranges for the seven continuous features."""
    ranges = fit_ranges(unscaled_features(spark, data_dir))
    return save_table(ranges, scratch_folder(spark, "scaler"), RANGES)


def scaled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return the feature table scaled to [0, 1] with its saved ranges."""
    unscaled = materialize(unscaled_features(spark, data_dir), "features")
    with VersionedOutput(spark, scratch_folder(spark, "scaled")).replace() as version:
        return version.write("features", scale_and_save_ranges(unscaled, version))


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label distribution before and after dropping the feature warm-up rows."""
    return profiling.class_balance_by_stage(bar_histories(spark, data_dir))


def price_volume_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of unscaled price and volume with 150 equal-width bins each."""
    return profiling.price_volume_histograms(unscaled_features(spark, data_dir))


def records_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count feature rows per calendar year."""
    return profiling.records_per_year(unscaled_features(spark, data_dir))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of the nine features and the label."""
    return correlations.correlation_matrix(unscaled_features(spark, data_dir))


def target_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by the strength of their correlation with next-day direction."""
    return correlations.target_correlations(unscaled_features(spark, data_dir))


def target_correlations_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's correlation with next-day direction per year."""
    return correlations.target_correlations_by_year(unscaled_features(spark, data_dir))


def longest_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price and volume series for the ticker with the most feature rows.

    That ticker also has the most clean bars, so filtering first avoids sorting the other tickers.
    """
    is_longest = profiling.is_most_frequent_ticker(clean_bars(spark, data_dir))
    history = Histories.of_raw_bars(
        load(spark, data_dir, "daily_bars").filter(is_longest)
    )
    return profiling.price_series(features.feature_table(history))


def profile_feature_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the unscaled features and return all report metrics."""
    report = profile_features(
        unscaled_features(spark, data_dir), scratch_folder(spark, "profile")
    )
    return profile_metrics(report)
