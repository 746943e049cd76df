"""Train, tune and apply the direction model on stored feature datasets."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id

from candlewick.execution import run_concurrently
from candlewick.operators import metrics, model_selection
from candlewick.operators.features import finalize_features, with_window_features
from candlewick.operators.forest import ForestSettings, fit_forest, predict, score
from candlewick.operators.histories import Histories
from candlewick.operators.splitting import filter_since, time_split
from candlewick.plans.prepare import scale_and_save_ranges
from candlewick.schemas import SCALED_FEATURES
from candlewick.sources.feature_dataset import (
    RANGES,
    open_feature_dataset,
    read_feature_dataset,
)
from candlewick.sources.models import load_model, save_model
from candlewick.sources.outputs import VersionedOutput, Version, save_table
from candlewick.sources.tables import small_table
from candlewick.storage import materialize

log = logging.getLogger(__name__)

TUNING_RESULT = "max_depth int, min_leaf int, n_fit long, n_validate long, accuracy double, chosen boolean"

_ID_AND_LABEL_COLUMNS = ("row_id", "ticker", "date", "target")


@contextmanager
def _create_model_version(
    spark: SparkSession, dataset: str, models: str
) -> Iterator[tuple[DataFrame, Version]]:
    """Yield a dataset's features and a new model version with a copy of any scaling ranges."""
    features, ranges = open_feature_dataset(spark, dataset)
    with VersionedOutput(spark, models).replace() as version:
        if ranges is not None:
            version.write(RANGES, ranges)
        yield features, version


def _train_and_save(
    version: Version, features: DataFrame, settings: ForestSettings
) -> None:
    """Fit on a chronological split and save the model, test predictions and reports."""
    split = time_split(features)
    model = fit_forest(split.train, settings, split.n_train)

    def write_split_summary() -> None:
        for row in version.write("split_summary", split.summary()).collect():
            log.info("%s: %d rows, %s to %s", *row[:4])

    def evaluate_model() -> None:
        predictions = predict(split.test, model).select(
            *_ID_AND_LABEL_COLUMNS, "prediction", "probability"
        )
        saved_predictions = version.write("test_predictions", predictions)
        for row in version.write(
            "test_report", metrics.classification_report(saved_predictions)
        ).collect():
            log.info(
                "%s: precision %.3f, recall %.3f, F1 %.3f, support %d, accuracy %.3f",
                *row
            )

    run_concurrently(
        version.spark,
        lambda: save_model(model, version),
        write_split_summary,
        evaluate_model,
    )


def train_direction_model(
    spark: SparkSession,
    dataset: str,
    models: str,
    settings: ForestSettings = ForestSettings(),
) -> Version:
    """Train and test on a chronological 80/20 split of recent rows, and save a new model.

    The returned version also contains `split_summary`, `test_predictions` and `test_report`.
    """
    with _create_model_version(spark, dataset, models) as (features, version):
        _train_and_save(version, features, settings)
    return version


def retrain_on_all_rows(
    spark: SparkSession,
    dataset: str,
    models: str,
    settings: ForestSettings = ForestSettings(),
) -> Version:
    """Refit on the training and test periods and save the model. Use after validating settings."""
    with _create_model_version(spark, dataset, models) as (features, version):
        save_model(fit_forest(filter_since(features), settings), version)
    return version


def train_on_unscaled(
    features: DataFrame, models: str, settings: ForestSettings = ForestSettings()
) -> Version:
    """Scale a feature table, train on it, and save the model with its scaling ranges."""
    row_id = monotonically_increasing_id()
    features_with_id = materialize(features.withColumn("row_id", row_id), "features")
    with VersionedOutput(features.sparkSession, models).replace() as version:
        _train_and_save(
            version, scale_and_save_ranges(features_with_id, version), settings
        )
    return version


def tune_direction_model(
    spark: SparkSession,
    dataset: str,
    models: str,
    settings: ForestSettings = ForestSettings(),
) -> Version:
    """Tune depth and leaf size. Save the best model and a `settings` table of all trials."""
    with _create_model_version(spark, dataset, models) as (features, version):
        trials = model_selection.tune_forest(features, settings)
        best = trials[0]
        results = [
            (
                t.settings.max_depth,
                t.settings.min_leaf,
                t.n_train,
                t.n_test,
                t.accuracy,
                t is best,
            )
            for t in trials
        ]
        save_model(best.model, version)
        version.write("settings", small_table(spark, results, TUNING_RESULT))
    return version


def score_dataset(
    spark: SparkSession, dataset: str, models: str, output: str
) -> DataFrame:
    """Backfill signals for every row of a dataset with the latest model, replacing `output`."""
    scored = score(
        read_feature_dataset(spark, dataset), load_model(spark, models).model
    )
    signals = scored.select(
        *_ID_AND_LABEL_COLUMNS, "prediction", "signal", "probability"
    )
    return save_table(signals, output, "predictions")


def score_raw_bars(raw_bars: DataFrame, models: str, output: str) -> DataFrame:
    """Score raw bars using only the saved model artifacts, replacing `output`.

    Bars after the warm-up period are scaled once with the model's saved ranges, without clipping.
    """
    saved_model = load_model(raw_bars.sparkSession, models)
    scaler = saved_model.scaler()
    features = finalize_features(
        with_window_features(Histories.of_raw_bars(raw_bars), place="place")
    )
    scored = score(scaler.apply(features), saved_model.model).select(
        "ticker",
        "place",
        "date",
        "target",
        *SCALED_FEATURES,
        "prediction",
        "probability"
    )
    return save_table(scored, output, "predictions")
