"""Tests for data splitting and for training, evaluating and selecting the direction model."""

import math
import random
import re
from dataclasses import replace

import pytest
from pyspark.errors import PythonException
from pyspark.ml.functions import vector_to_array
from pyspark.sql.functions import (
    array_max,
    col,
    desc,
    explode,
    lit,
    sequence,
    spark_partition_id,
    when,
)

from candlewick.operators import forest, metrics, model_selection, splitting
from candlewick.operators.reshape import repeat_rows
from candlewick.plans import train
from candlewick.queries import model as model_queries
from candlewick.queries.market_data import load, location
from candlewick.schemas import (
    DOUBLE,
    INT,
    MODEL_FEATURES,
    NUMBERED_FEATURE_ROW,
    make_schema,
)
from candlewick.sources.models import load_model
from candlewick.sources.outputs import VersionedOutput
from tests.compare import assert_same_table, run_reference_query
from tests.market import SMALL_FOREST, day, make_feature_row, table, write_folder


@pytest.fixture(scope="module")
def rows(spark, odd_market):
    return load(spark, odd_market, "feature_rows")


@pytest.fixture(scope="module")
def in_time_order(rows):
    recent_rows = [row for row in rows.collect() if row.date.year >= 2010]
    return sorted(recent_rows, key=lambda row: (row.date, row.ticker, row.row_id))


def row_ids(rows):
    return {row.row_id for row in rows}


def test_single_date_can_span_train_and_test_sets(spark):
    records = [
        make_feature_row(9 - i, t, day(0), random.Random(i))
        for i, t in enumerate("ABCDEFG")
    ]
    split = splitting.time_split(table(spark, records, NUMBERED_FEATURE_ROW))
    assert (split.n_train, split.n_test) == (5, 2)
    assert {row.ticker for row in split.test.collect()} == {"F", "G"}


def test_validation_set_falls_between_train_and_test_sets(rows, in_time_order):
    n_train = len(in_time_order) * 4 // 5
    n_fit = n_train * 4 // 5
    split = splitting.validation_split(rows)
    assert row_ids(split.train.collect()) == row_ids(in_time_order[:n_fit])
    assert row_ids(split.test.collect()) == row_ids(in_time_order[n_fit:n_train])


def test_classification_report(spark):
    pairs = [
        {"target": t, "prediction": p} for t, p in zip([1, 1, 1, 0, 0], [1, 1, 0, 0, 1])
    ]
    predictions_df = table(spark, pairs, make_schema(target=INT, prediction=INT))
    report = {
        label: values
        for label, *values in metrics.classification_report(predictions_df).collect()
    }
    assert report == {
        "0": pytest.approx([1 / 2, 1 / 2, 1 / 2, 2, 0.6]),
        "1": pytest.approx([2 / 3, 2 / 3, 2 / 3, 3, 0.6]),
        "macro": pytest.approx([7 / 12, 7 / 12, 7 / 12, 5, 0.6]),
        "weighted": pytest.approx([0.6, 0.6, 0.6, 5, 0.6]),
    }
    empty_input_report = metrics.classification_report(
        predictions_df.limit(0)
    ).collect()
    assert {row[1:] for row in empty_input_report} == {(0,) * 5}


def test_full_forest_beats_random_baseline_on_test_set(spark, test_data):
    data_dir = str(test_data / "sf0.01")
    predictions_df = model_queries.train_direction_model(spark, data_dir)
    predictions = predictions_df.collect()
    split = run_reference_query("time_split", data_dir).to_pylist()
    assert row_ids(predictions) == {
        row["row_id"] for row in split if row["split"] == "test"
    }
    assert all(0.5 <= row.probability <= 1 for row in predictions)
    assert sum(row.prediction == row.target for row in predictions) >= 0.58 * len(
        predictions
    )
    report_df = model_queries.evaluate_direction_model(spark, data_dir)
    assert_same_table(report_df, metrics.classification_report(predictions_df))


def test_predictive_feature_has_highest_importance(spark, odd_market):
    ranked = (
        model_queries.forest_feature_importance(spark, odd_market)
        .orderBy("place")
        .collect()
    )
    assert ranked[0].feature == "price_change"
    assert {row.feature for row in ranked} == set(MODEL_FEATURES)
    assert sum(row.importance for row in ranked) == pytest.approx(1)


def test_model_is_independent_of_partitioning_and_test_rows(spark, rows, models):
    is_test = ~splitting.time_split(rows).is_train
    perturbed_df = rows.repartition(7).withColumns(
        {
            name: when(is_test, 0).otherwise(col(name))
            for name in ("target", "price_change")
        }
    )
    refitted_model = forest.fit_forest(
        splitting.time_split(perturbed_df).train, SMALL_FOREST
    )
    saved_model = load_model(spark, models).model
    assert_same_table(
        forest.predict(rows, refitted_model), forest.predict(rows, saved_model)
    )


def test_model_is_independent_of_core_count(spark, rows, monkeypatch):
    expanded_df = rows.withColumn("volume", explode(sequence(lit(1), lit(10))))
    prediction_dfs = []
    for n_cores in (2, 4):
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", n_cores)
        prediction_dfs.append(
            forest.predict(
                rows, forest.fit_forest(expanded_df.repartition(n_cores), SMALL_FOREST)
            )
        )
    assert_same_table(*prediction_dfs)


def test_repeat_rows_distributes_duplicates_across_partitions(spark):
    repeated_df = repeat_rows(spark.sql("SELECT 'same' AS value, 300000L AS n"), "n", 8)
    partition_sizes = [
        n for _, n in repeated_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 300_000 and max(partition_sizes) <= 100_000


def test_retraining_includes_test_period(spark, odd_market, rows, tmp_path):
    train.retrain_on_all_rows(
        spark, location(odd_market, "feature_rows"), str(tmp_path), SMALL_FOREST
    )
    expected_model = forest.fit_forest(splitting.filter_since(rows), SMALL_FOREST)
    retrained_model = load_model(spark, str(tmp_path)).model
    assert_same_table(
        forest.predict(rows, retrained_model), forest.predict(rows, expected_model)
    )


def test_scoring_raw_bars_requires_scaling_ranges(spark, odd_market, models, tmp_path):
    with pytest.raises(ValueError, match="no scaling ranges"):
        train.score_raw_bars(
            load(spark, odd_market, "daily_bars"), models, str(tmp_path)
        )


def test_backfill_matches_test_predictions(spark, odd_market, rows, models, tmp_path):
    scored_df = train.score_dataset(
        spark, location(odd_market, "feature_rows"), models, str(tmp_path)
    )
    signals = {row.row_id: row for row in scored_df.collect()}
    assert set(signals) == row_ids(rows.collect())
    for expected in (
        VersionedOutput(spark, models).current().read("test_predictions").collect()
    ):
        assert signals[expected.row_id].signal == ("DOWN", "UP")[expected.prediction]
        assert signals[expected.row_id].probability == round(expected.probability, 4)


def test_batch_scoring_matches_mllib_exactly_including_at_split_thresholds(
    spark, rows, models
):
    model = load_model(spark, models).model
    splits = set(
        re.findall(r"feature (\d+) <= (\S+)\)", model.stages[-1].toDebugString)
    )
    edge_cases = [
        (MODEL_FEATURES[int(index)], float(threshold)) for index, threshold in splits
    ]
    edge_cases += [
        (name, extreme) for name in MODEL_FEATURES for extreme in (-math.inf, math.inf)
    ]
    inputs = [row.asDict() for row in rows.select(*MODEL_FEATURES).collect()]
    inputs += [
        {**row, name: value} for row in inputs[:20] for name, value in edge_cases
    ]
    predictions_df = forest.predict(
        table(spark, inputs, make_schema(**dict.fromkeys(MODEL_FEATURES, DOUBLE))),
        model,
    )
    max_probability = array_max(vector_to_array("_class_probabilities"))
    comparison_df = model.transform(predictions_df).select(
        "prediction", "probability", "_class", max_probability
    )
    results = comparison_df.collect()
    assert splits and len(results) == len(inputs)
    assert [row[:2] for row in results] == [row[2:] for row in results]


def test_scoring_uses_single_vectorized_udf_call(spark, rows, models, capsys):
    forest.score(rows, load_model(spark, models).model).explain()
    physical_plan = capsys.readouterr().out
    assert (physical_plan.count("ArrowEvalPython"), physical_plan.count("call(")) == (
        1,
        1,
    )
    assert "UDF(" not in physical_plan and "Exchange" not in physical_plan


@pytest.mark.parametrize("missing", [None, math.nan])
def test_predict_raises_on_null_or_nan_feature(spark, rows, models, missing):
    invalid_df = rows.withColumn("volume", lit(missing).cast("double"))
    with pytest.raises(PythonException, match="null or NaN feature"):
        forest.predict(invalid_df, load_model(spark, models).model).collect()


@pytest.mark.parametrize("target", [0, 1])
def test_single_training_row_produces_forest_without_splits(spark, rows, target):
    training_row = {
        **make_feature_row(1, "A", day(0), random.Random(1)),
        "target": target,
    }
    model = forest.fit_forest(table(spark, [training_row], NUMBERED_FEATURE_ROW))
    predictions_df = (
        forest.predict(rows, model).select("prediction", "probability").distinct()
    )
    assert predictions_df.collect() == [(target, 1.0)]
    assert set(forest.feature_importances(model).values()) == {0}


def test_empty_training_set_saves_no_model(spark, tmp_path):
    data_dir = write_folder(
        tmp_path, feature_rows=[make_feature_row(1, "A", day(0), random.Random(1))]
    )
    with pytest.raises(forest.NoTrainingRowsError):
        train.train_direction_model(
            spark, location(data_dir, "feature_rows"), f"{tmp_path}/models"
        )
    assert VersionedOutput(spark, f"{tmp_path}/models").versions() == []
    assert model_queries.train_direction_model(spark, data_dir).isEmpty()


def test_walk_forward_validation_uses_expanding_training_window(rows, in_time_order):
    trials = model_selection.run_walk_forward_validation(rows, SMALL_FOREST)
    n_rows = len(in_time_order)
    assert len(trials) == 4
    for fold, trial in enumerate(trials, 1):
        test_rows = in_time_order[fold * n_rows // 5 : (fold + 1) * n_rows // 5]
        positive_rate = sum(row.target for row in test_rows) / len(test_rows)
        assert (trial.n_train, trial.n_test) == (fold * n_rows // 5, len(test_rows))
        assert (trial.first_date, trial.last_date) == (
            test_rows[0].date,
            test_rows[-1].date,
        )
        assert trial.majority_share == pytest.approx(
            max(positive_rate, 1 - positive_rate)
        )
        assert trial.accuracy > trial.majority_share


def test_tuning_saves_best_model_and_breaks_ties_by_simplicity(
    spark, odd_market, tmp_path
):
    dataset_path = location(odd_market, "feature_rows")
    trials_df = train.tune_direction_model(
        spark, dataset_path, str(tmp_path), SMALL_FOREST
    ).read("settings")
    best, *others = trials_df.orderBy(
        desc("accuracy"), "max_depth", desc("min_leaf")
    ).collect()
    assert best.chosen and [row.chosen for row in others] == [False] * 3
    saved_forest = load_model(spark, str(tmp_path)).model.stages[-1]
    assert (saved_forest.getMaxDepth(), saved_forest.getMinInstancesPerNode()) == (
        best.max_depth,
        best.min_leaf,
    )


def test_feature_elimination_retains_predictive_feature(rows):
    trials = model_selection.eliminate_features(rows, replace(SMALL_FOREST, trees=10))
    feature_sets = [trial.settings.features for trial in trials]
    assert [len(features) for features in feature_sets] == [9, 7, 5, 3]
    assert all(
        set(later) < set(earlier)
        for earlier, later in zip(feature_sets, feature_sets[1:])
    )
    assert "price_change" in feature_sets[-1] and trials[-1].accuracy > 0.7


def test_importance_ties_drop_later_features():
    assert model_selection.drop_least_important_features(
        {"a": 0, "b": 1, "c": 0, "d": 0}, 2
    ) == ("a", "b")
