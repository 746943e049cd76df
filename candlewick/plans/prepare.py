"""Build the labelled, scaled feature dataset from downloaded price files."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws

from candlewick.execution import run_concurrently
from candlewick.operators import outliers, profiling, quality
from candlewick.operators.cleaning import count_occurrences, filter_valid_bars
from candlewick.operators.features import with_features_and_label
from candlewick.operators.reshape import to_metric_rows
from candlewick.operators.scaling import check_unit_range, fit_ranges
from candlewick.plans.profile import write_profile
from candlewick.sources.downloads import open_download, read_bars
from candlewick.sources.feature_dataset import (
    RANGES,
    load_scaler,
    write_feature_dataset,
)
from candlewick.sources.outputs import VersionedOutput, Version
from candlewick.storage import materialize

log = logging.getLogger(__name__)


def scale_and_save_ranges(features: DataFrame, version: Version) -> DataFrame:
    """Fit and save min-max ranges, then return the features scaled with the saved ranges."""
    version.write(RANGES, fit_ranges(features))
    return load_scaler(version).apply(features)


def _write_dataset(features: DataFrame, version: Version) -> None:
    saved_features = write_feature_dataset(
        scale_and_save_ranges(features, version), version
    )
    version.write("scaled_ranges", check_unit_range(saved_features))


def prepare_feature_dataset(
    spark: SparkSession, download: str, output: str, largest: int | None = None
) -> Version:
    """Clean, label and scale all price files, or only the `largest` ones, replacing `output`.

    The returned version contains the CSV `dataset`, the same data as the `feature_rows` table,
    the scaling `ranges` and the observed `scaled_ranges`. It also contains the `faults`, `funnel`,
    `outliers` and `label_balance` reports and the data profile, all in original units.
    """
    raw_bars = materialize(
        count_occurrences(read_bars(open_download(spark, download), largest)), "bars"
    )
    valid_bars = filter_valid_bars(raw_bars.drop("copies"))
    labelled = materialize(with_features_and_label(valid_bars), "features")
    features = labelled.filter("warmed_up").drop("warmed_up")
    with VersionedOutput(spark, output).replace() as version:
        run_concurrently(
            spark,
            lambda: _write_dataset(features, version),
            lambda: write_profile(features, version),
            lambda: version.write("outliers", outliers.iqr_outliers(valid_bars)),
            lambda: version.write("faults", quality.audit_bars(raw_bars)),
            lambda: version.write("funnel", quality.cleaning_funnel(raw_bars)),
            lambda: version.write(
                "label_balance", profiling.class_balance(labelled, "labelled")
            ),
        )
    for stage in sorted(version.read("funnel").collect()):
        log.info("%s: %d rows (%d dropped)", stage.stage, stage.n_rows, stage.n_dropped)
    return version


def preparation_metrics(version: Version) -> DataFrame:
    """Return a run's saved data quality metrics as (`section`, `item`, `value`) rows."""
    labels = version.read("label_balance")
    ranges = version.read("scaled_ranges")
    fault_key = concat_ws("|", "fault", "column_name")
    return to_metric_rows(
        {
            "rows": version.read("funnel").select("stage", "n_rows"),
            "fault": version.read("faults").select(fault_key, "n_rows"),
            "outliers": version.read("outliers").select("column_name", "n_outliers"),
            "label_rows": labels.select("target", "n_rows"),
            "label_percent": labels.select("target", "percent"),
            "scaled_min": ranges.select("feature", "min_value"),
            "scaled_max": ranges.select("feature", "max_value"),
        }
    )
