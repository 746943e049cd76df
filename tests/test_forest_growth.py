"""Tests that a random forest trained on compact row blocks matches the one MLlib fits."""

import math
from unittest.mock import Mock

import pytest
from pyspark.errors import PythonException
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, monotonically_increasing_id, pmod, xxhash64

from candlewick.operators import forest, forest_samples, model_selection, splitting
from candlewick.operators.forest import ForestSettings
from candlewick.schemas import MODEL_FEATURES
from tests.market import SMALL_FOREST, day


def make_noisy_rows(spark, n_rows):
    """Generate synthetic rows with duplicates, a constant feature and a mixed-sign feature with zeros."""

    def uniform(name):
        return pmod(xxhash64(lit(name), col("id") % 11_000), lit(10**6)) / 10**6

    columns = {name: uniform(name) for name in MODEL_FEATURES} | {
        "volume": lit(0.5),
        "ma_cross": F.round(uniform("ma_cross") - 0.5, 2),
        "day_of_week": (5 * uniform("day_of_week")).cast("int"),
        "target": (uniform("price_change") < uniform("noise")).cast("int"),
    }
    return spark.range(n_rows).withColumns(columns).drop("id")


def describe_forest(model):
    return (
        model.toDebugString.splitlines()[1:],
        model.featureImportances.toArray().tolist(),
    )


@pytest.mark.parametrize(
    ("n_rows", "settings"),
    [
        (12_000, ForestSettings(trees=12, min_leaf=20)),
        (
            25,
            ForestSettings(
                trees=3, min_leaf=1, seed=-7, features=("month", "price_change")
            ),
        ),
    ],
)
def test_forest_matches_mllib_exactly(spark, monkeypatch, n_rows, settings):
    monkeypatch.setattr(forest_samples, "_BLOCK_ROWS", 700)
    df = make_noisy_rows(spark, n_rows)
    actual_model = forest.fit_forest(df, settings).stages[-1]
    assembler = VectorAssembler(
        inputCols=list(settings.features), outputCol="_features"
    )
    train_df = assembler.transform(
        forest.partition_training_rows(df, settings.features)
    )
    expected_model = RandomForestClassifier(
        featuresCol="_features",
        labelCol="target",
        numTrees=settings.trees,
        maxDepth=settings.max_depth,
        minInstancesPerNode=settings.min_leaf,
        seed=settings.seed,
        featureSubsetStrategy="sqrt",
    ).fit(train_df)
    assert describe_forest(actual_model) == describe_forest(expected_model)
    predictions = (
        actual_model.transform(expected_model.transform(train_df))
        .select("_votes", "rawPrediction")
        .collect()
    )
    assert len(predictions) == n_rows and all(
        actual == expected for actual, expected in predictions
    )


def test_blocks_store_every_row_in_one_byte_per_feature_and_tree(spark, monkeypatch):
    monkeypatch.setattr(forest_samples, "_BLOCK_ROWS", 100)
    monkeypatch.setattr(forest_samples, "_TASK_ROWS", 500)
    with forest_samples.drawn_samples(
        make_noisy_rows(spark, 4000), MODEL_FEATURES, 20, 1
    ) as samples:
        block_sizes = samples.blocks.map(
            lambda block: sum(array.nbytes for array in block)
        )
        bytes_per_task = block_sizes.glom().map(sum).collect()
    row_bytes = len(MODEL_FEATURES) + 1 + 20
    assert (
        sum(bytes_per_task) == 4000 * row_bytes
        and max(bytes_per_task) <= 500 * row_bytes
    )


@pytest.mark.parametrize(
    ("name", "value"), [("volume", None), ("month", math.inf), ("target", 2)]
)
def test_invalid_training_row_raises(spark, name, value):
    df = make_noisy_rows(spark, 10).withColumn(name, lit(value).cast("double"))
    with pytest.raises(PythonException, match="a training row has"):
        forest.fit_forest(df, SMALL_FOREST)


def test_tuning_samples_once_and_derives_shallow_forests_from_deep_ones(
    spark, monkeypatch
):
    id_columns = {"row_id": monotonically_increasing_id(), "ticker": lit("A")}
    df = (
        make_noisy_rows(spark, 1000)
        .withColumns(id_columns)
        .withColumn("date", lit(day(0)))
    )
    for func_name in ("drawn_samples", "grow_trees"):
        monkeypatch.setattr(forest, func_name, Mock(wraps=getattr(forest, func_name)))
    trials = model_selection.tune_forest(
        df, SMALL_FOREST, depths=(2, 4), leaf_sizes=(5, 100)
    )
    assert (forest.drawn_samples.call_count, forest.grow_trees.call_count) == (1, 2)
    assert len(trials) == 4
    train_df = splitting.validation_split(df).train
    for trial in trials:
        expected_model = forest.fit_forest(train_df, trial.settings)
        assert describe_forest(trial.model.stages[-1]) == describe_forest(
            expected_model.stages[-1]
        )
