"""Out-of-time validation, hyperparameter tuning and feature selection for random forests."""

import datetime
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.execution import map_concurrently
from candlewick.operators import metrics
from candlewick.operators.forest import (
    ForestSettings,
    feature_importances,
    fit_forest,
    fit_forests,
    predict,
)
from candlewick.operators.splitting import (
    TimeSplit,
    validation_split,
    walk_forward_splits,
)


@dataclass(frozen=True)
class Trial:
    """A random forest fitted on a time split's training set, with its test set metrics."""

    settings: ForestSettings
    model: PipelineModel
    n_train: int
    n_test: int
    first_date: datetime.date
    last_date: datetime.date
    majority_share: float
    accuracy: float


def run_trial(split: TimeSplit, settings: ForestSettings) -> Trial:
    """Fit a forest on the split's training set and evaluate it on the test set."""
    return _evaluate_trial(
        split, settings, fit_forest(split.train, settings, split.n_train)
    )


def _evaluate_trial(
    split: TimeSplit, settings: ForestSettings, model: PipelineModel
) -> Trial:
    summary = predict(split.test, model).agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        metrics.majority_share("target").alias("majority_share"),
        metrics.accuracy("target").alias("accuracy"),
    )
    return Trial(
        settings, model, split.n_train, split.n_test, **summary.first().asDict()
    )


def run_walk_forward_validation(
    features: DataFrame, settings: ForestSettings = ForestSettings(), n_blocks: int = 5
) -> list[Trial]:
    """Run one trial per consecutive period, training on all data before that period."""
    splits = walk_forward_splits(features, n_blocks)
    return map_concurrently(
        features.sparkSession, lambda split: run_trial(split, settings), splits
    )


def tune_forest(
    features: DataFrame,
    settings: ForestSettings = ForestSettings(),
    depths: Sequence[int] = (5, 10),
    leaf_sizes: Sequence[int] = (50, 200),
) -> list[Trial]:
    """Grid search over tree depth and leaf size.

    Trials are sorted by descending validation accuracy, with simpler forests first on ties.
    """
    split = validation_split(features)
    grid = [
        replace(settings, max_depth=d, min_leaf=leaf)
        for d in depths
        for leaf in leaf_sizes
    ]
    fitted = zip(grid, fit_forests(split.train, grid, split.n_train))
    trials = map_concurrently(
        features.sparkSession,
        lambda candidate: _evaluate_trial(split, *candidate),
        fitted,
    )
    return sorted(
        trials, key=lambda t: (-t.accuracy, t.settings.max_depth, -t.settings.min_leaf)
    )


def drop_least_important_features(
    importances: dict[str, float], n_to_drop: int
) -> tuple[str, ...]:
    """Drop the least important features, preserving order. On ties, drop the later feature."""
    least_important = sorted(reversed(importances), key=importances.get)[:n_to_drop]
    return tuple(name for name in importances if name not in least_important)


def eliminate_features(
    features: DataFrame,
    settings: ForestSettings = ForestSettings(),
    step: int = 2,
    min_features: int = 3,
) -> list[Trial]:
    """Run recursive feature elimination, dropping the `step` least important features per trial."""
    split = validation_split(features)
    trials = [run_trial(split, settings)]
    while len(trials[-1].settings.features) - step >= min_features:
        remaining = drop_least_important_features(
            feature_importances(trials[-1].model), step
        )
        trials.append(run_trial(split, replace(settings, features=remaining)))
    return trials
