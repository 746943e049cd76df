"""Versioned model storage. Each training run adds a version, and scoring loads the latest."""

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from candlewick import storage
from candlewick.operators.scaling import Scaler
from candlewick.operators.votes import load_and_cache_trees
from candlewick.sources.feature_dataset import RANGES, load_scaler
from candlewick.sources.outputs import VersionedOutput, Version

_MODEL = "model"


@dataclass(frozen=True)
class SavedModel:
    """A loaded model and the output version containing the model and its reports."""

    model: PipelineModel
    version: Version

    def scaler(self) -> Scaler:
        """Load the scaler used for the training data, which is required to score raw bars."""
        if not storage.exists(self.version.spark, self.version.path(RANGES)):
            raise ValueError(
                f"the model at {self.version.folder} has no scaling ranges;"
                " train it on a prepared dataset or on a bar store"
            )
        return load_scaler(self.version)


def save_model(model: PipelineModel, version: Version) -> None:
    """Save a model to an uncommitted version."""
    model.write().session(version.spark).save(version.path(_MODEL))


def save_model_version(
    spark: SparkSession, model: PipelineModel, location: str
) -> Version:
    """Commit a new version at `location` containing only the model."""
    with VersionedOutput(spark, location).replace() as version:
        save_model(model, version)
    return version


def load_model(spark: SparkSession, location: str) -> SavedModel:
    """Load the latest model version at `location`."""
    version = VersionedOutput(spark, location).current()
    model = PipelineModel.read().session(spark).load(version.path(_MODEL))
    load_and_cache_trees(spark, model, version.path(_MODEL))
    return SavedModel(model, version)
