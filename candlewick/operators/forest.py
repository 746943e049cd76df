"""Train and apply the random forest that predicts next-day price direction."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from candlewick.execution import map_concurrently
from candlewick.functions.numbers import fast_round
from candlewick.functions.signals import signal_label
from candlewick.operators.forest_growth import grow_trees
from candlewick.operators.forest_model import build_pipeline_model
from candlewick.operators.forest_samples import drawn_samples
from candlewick.operators.reshape import repeat_rows
from candlewick.operators.votes import forest_prediction
from candlewick.schemas import MODEL_FEATURES

PROBABILITY_PLACES = 4

_MIN_TASKS, _ROWS_PER_TASK = 8, 250_000


class NoTrainingRowsError(ValueError):
    """Raised when the training set is empty."""


@dataclass(frozen=True)
class ForestSettings:
    """Hyperparameters. Trees are shallow with large leaves, as daily returns are mostly noise."""

    trees: int = 100
    max_depth: int = 10
    min_leaf: int = 50
    seed: int = 42
    features: tuple[str, ...] = MODEL_FEATURES


def fit_forest(
    rows: DataFrame,
    settings: ForestSettings = ForestSettings(),
    n_rows: int | None = None,
) -> PipelineModel:
    """Fit a forest to predict `target` using all given rows. Pass `n_rows` to skip a count."""
    (model,) = fit_forests(rows, [settings], n_rows)
    return model


def fit_forests(
    rows: DataFrame, grid: Sequence[ForestSettings], n_rows: int | None = None
) -> list[PipelineModel]:
    """Fit one forest per `grid` entry, with the same results as `fit_forest`.

    Entries may differ only in depth and leaf size. All forests share the same samples, and
    shallower ones are built by truncating the deepest forest with the same leaf size.
    """
    spark = rows.sparkSession
    shared_params = {(tuple(s.features), s.trees, s.seed) for s in grid}
    if not grid:
        return []
    if len(shared_params) > 1:
        raise ValueError(
            "forests fitted together may differ only in depth and leaf size"
        )
    features, n_trees, seed = shared_params.pop()
    depths = {s.min_leaf: s.max_depth for s in sorted(grid, key=lambda s: s.max_depth)}
    with drawn_samples(
        partition_training_rows(rows, features, n_rows), features, n_trees, seed
    ) as samples:
        forests = map_concurrently(
            spark,
            lambda min_leaf: grow_trees(samples, depths[min_leaf], min_leaf),
            depths,
        )
    roots_by_min_leaf = dict(zip(depths, forests))

    def build_model(settings: ForestSettings) -> PipelineModel:
        roots = [
            root.down_to(settings.max_depth)
            for root in roots_by_min_leaf[settings.min_leaf]
        ]
        return build_pipeline_model(
            roots, samples, features, _build_classifier(settings)
        )

    return map_concurrently(spark, build_model, grid)


def partition_training_rows(
    rows: DataFrame, features: Sequence[str], n_rows: int | None = None
) -> DataFrame:
    """Return the features and `target` of all rows, partitioned deterministically for sampling.

    Bootstrap samples depend on row position, so rows are partitioned and sorted by their own
    values. The same rows then produce the same forest regardless of cluster size, storage
    layout or task retries.
    """
    n_rows = rows.count() if n_rows is None else n_rows
    if n_rows == 0:
        raise NoTrainingRowsError("there are no training rows")
    row_counts = rows.groupBy(*features, "target").count()
    return repeat_rows(row_counts, "count", _MIN_TASKS + n_rows // _ROWS_PER_TASK)


def _build_classifier(settings: ForestSettings) -> RandomForestClassifier:
    return RandomForestClassifier(
        featuresCol="_features",
        labelCol="target",
        rawPredictionCol="_votes",
        probabilityCol="_class_probabilities",
        predictionCol="_class",
        numTrees=settings.trees,
        maxDepth=settings.max_depth,
        minInstancesPerNode=settings.min_leaf,
        seed=settings.seed,
        impurity="gini",
        bootstrap=True,
        featureSubsetStrategy="sqrt",
    )


def model_features(model: PipelineModel) -> list[str]:
    """Return the model's input columns, in order."""
    return model.stages[0].getInputCols()


def feature_importances(model: PipelineModel) -> dict[str, float]:
    """Return each feature's share of the forest's decrease in Gini impurity."""
    importances = model.stages[-1].featureImportances.toArray().tolist()
    return dict(zip(model_features(model), importances))


def predict(rows: DataFrame, model: PipelineModel) -> DataFrame:
    """Add the most likely class as `prediction`, along with its `probability`."""
    predictions = rows.withColumn("_call", forest_prediction(rows.sparkSession, model))
    return predictions.select(*rows.columns, "_call.prediction", "_call.probability")


def score(rows: DataFrame, model: PipelineModel) -> DataFrame:
    """Add `prediction`, `signal` and `probability` in their published format."""
    return predict(rows, model).select(
        *rows.columns,
        "prediction",
        signal_label(col("prediction")).alias("signal"),
        fast_round(col("probability"), PROBABILITY_PLACES).alias("probability"),
    )
