"""Queries that train and evaluate the direction model on the feature dataset."""

from pyspark.sql import DataFrame, SparkSession

from candlewick.operators import forest, model_selection
from candlewick.plans import train
from candlewick.queries.dataset import feature_rows
from candlewick.queries.market_data import empty_without_training_rows, location
from candlewick.sources.models import load_model
from candlewick.sources.outputs import VersionedOutput
from candlewick.sources.tables import small_table
from candlewick.storage import scratch_folder

_ID_AND_LABEL_SCHEMA = "row_id long, ticker string, date date, target int"
_IMPORTANCE_SCHEMA = "feature string, importance double, place int"
_FOLD_SCHEMA = (
    "fold int, n_train long, n_test long, first_date date, last_date date,"
    " majority_share double, accuracy double"
)
_ELIMINATION_SCHEMA = "round_no int, n_features int, features string, n_fit long, n_validate long, accuracy double"


def train_and_save_model(spark: SparkSession, data_dir: str) -> str:
    """Train and save the direction model, and return its output directory."""
    model_dir = scratch_folder(spark, "models")
    train.train_direction_model(spark, location(data_dir, "feature_rows"), model_dir)
    return model_dir


@empty_without_training_rows(
    f"{_ID_AND_LABEL_SCHEMA}, prediction int, probability double"
)
def train_direction_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the model and return its test predictions for the latest 20% of recent rows."""
    dataset_path = location(data_dir, "feature_rows")
    model_dir = scratch_folder(spark, "models")
    return train.train_direction_model(spark, dataset_path, model_dir).read(
        "test_predictions"
    )


@empty_without_training_rows(
    "label string, precision double, recall double, f1 double, support long, accuracy double"
)
def evaluate_direction_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model's accuracy, precision, recall and F1 on the chronological holdout set."""
    return (
        VersionedOutput(spark, train_and_save_model(spark, data_dir))
        .current()
        .read("test_report")
    )


@empty_without_training_rows(
    f"{_ID_AND_LABEL_SCHEMA}, prediction int, signal string, probability double"
)
def score_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model, then score every row of the dataset."""
    dataset_path = location(data_dir, "feature_rows")
    model_dir = train_and_save_model(spark, data_dir)
    return train.score_dataset(
        spark, dataset_path, model_dir, scratch_folder(spark, "signals")
    )


@empty_without_training_rows(_IMPORTANCE_SCHEMA)
def forest_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by their importance in the trained model."""
    importances = forest.feature_importances(
        load_model(spark, train_and_save_model(spark, data_dir)).model
    )
    ranked_features = sorted(importances, key=lambda name: (-importances[name], name))
    rows = [
        (name, importances[name], rank) for rank, name in enumerate(ranked_features, 1)
    ]
    return small_table(spark, rows, _IMPORTANCE_SCHEMA)


def walk_forward_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accuracy for four walk-forward folds with an expanding training window."""
    trials = model_selection.run_walk_forward_validation(feature_rows(spark, data_dir))
    folds = [
        (
            fold,
            t.n_train,
            t.n_test,
            t.first_date,
            t.last_date,
            t.majority_share,
            t.accuracy,
        )
        for fold, t in enumerate(trials, 1)
    ]
    return small_table(spark, folds, _FOLD_SCHEMA)


@empty_without_training_rows(train.TUNING_RESULT)
def tune_forest_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return validation accuracy for each depth and leaf size, flagging the best combination."""
    dataset_path = location(data_dir, "feature_rows")
    model_dir = scratch_folder(spark, "models")
    return train.tune_direction_model(spark, dataset_path, model_dir).read("settings")


@empty_without_training_rows(_ELIMINATION_SCHEMA)
def eliminate_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return validation accuracy under recursive feature elimination, dropping two per round."""
    trials = model_selection.eliminate_features(feature_rows(spark, data_dir))
    rows = []
    for round_no, t in enumerate(trials, 1):
        features = t.settings.features
        rows.append(
            (
                round_no,
                len(features),
                ",".join(features),
                t.n_train,
                t.n_test,
                t.accuracy,
            )
        )
    return small_table(spark, rows, _ELIMINATION_SCHEMA)
