"""Exploratory data profiling of unscaled features."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws

from candlewick.operators import correlations, profiling
from candlewick.operators.reshape import to_metric_rows
from candlewick.sources.outputs import VersionedOutput, Version
from candlewick.storage import materialize


def write_profile(features: DataFrame, version: Version) -> None:
    """Write each section of the profile as a table. `features` is scanned once per section."""
    longest_history = features.filter(profiling.is_most_frequent_ticker(features))
    saved_tables = version.write_all(
        {
            "correlations": correlations.correlation_matrix(features),
            "histograms": profiling.price_volume_histograms(features),
            "class_balance": profiling.class_balance(features),
            "records_per_year": profiling.records_per_year(features),
            "longest_history": profiling.price_series(longest_history),
        }
    )
    version.write(
        "target_correlations", correlations.rank_by_target(saved_tables["correlations"])
    )


def profile_features(features: DataFrame, output: str) -> Version:
    """Profile an unscaled feature table, replacing the report at `output`."""
    with VersionedOutput(features.sparkSession, output).replace() as version:
        write_profile(materialize(features, "features"), version)
    return version


def profile_metrics(report: Version) -> DataFrame:
    """Return a saved profile's metrics as (`section`, `item`, `value`) rows."""
    histograms = report.read("histograms")
    column_name = col("column_name")
    column_pair = concat_ws("|", "col_a", "col_b")
    return to_metric_rows(
        {
            "class": report.read("class_balance").select("target", "n_rows"),
            "adj_close_bin": histograms.filter(column_name == "adj_close").select(
                "bin", "n_rows"
            ),
            "volume_bin": histograms.filter(column_name == "volume").select(
                "bin", "n_rows"
            ),
            "year": report.read("records_per_year"),
            "correlation": report.read("correlations").select(column_pair, "corr"),
            "longest": report.read("longest_history").groupBy("ticker").count(),
        }
    )
