"""Vectorized batch inference for a fitted random forest.

MLlib evaluates all trees for each row, and the full forest is far larger than the CPU cache.
Scoring a whole batch one tree at a time gives the same results several times faster.
"""

from functools import partial
from weakref import WeakKeyDictionary

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, col, get, when

from candlewick.functions.numbers import ratio_or_zero
from candlewick.storage import scratch_folder

# Arrays indexed by node: feature index, threshold, two children and two class probabilities.
Tree = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]

_tree_cache: WeakKeyDictionary[PipelineModel, list[Tree]] = WeakKeyDictionary()


def load_and_cache_trees(
    spark: SparkSession, model: PipelineModel, model_path: str
) -> None:
    """Load the trees saved at `model_path` and cache them for the lifetime of `model`."""
    is_leaf = col("leftChild") < 0
    counts = col("impurityStats")
    nodes = (
        spark.read.parquet(f"{model_path}/stages/*/data")
        .select("treeID", "nodeData.*")
        .select(
            "treeID",
            "id",
            when(is_leaf, 0).otherwise(col("split.featureIndex")),
            when(is_leaf, 0.0).otherwise(get("split.leftCategoriesOrThreshold", 0)),
            # Leaves point to themselves, so rows that reach one before max depth stay there.
            when(is_leaf, col("id")).otherwise(col("leftChild")),
            when(is_leaf, col("id")).otherwise(col("rightChild")),
            *[ratio_or_zero(counts[label], counts[0] + counts[1]) for label in (0, 1)],
        )
        .toArrow()
        .sort_by([("treeID", "ascending"), ("id", "ascending")])
    )
    _, node_ids, feature, threshold, left, right, *probs = (
        column.to_numpy() for column in nodes
    )
    children = np.column_stack([left, right]).astype(np.intp)
    node_arrays = (feature.astype(np.intp), threshold, children, np.column_stack(probs))
    tree_boundaries = np.flatnonzero(node_ids == 0)[1:]
    _tree_cache[model] = list(
        zip(*(np.split(array, tree_boundaries) for array in node_arrays))
    )


def forest_prediction(spark: SparkSession, model: PipelineModel) -> Column:
    """Return a struct column with the most likely class as `prediction`, and its `probability`.

    As in training, a null or NaN feature raises an error.
    """
    if model not in _tree_cache:
        model_path = f"{scratch_folder(spark, 'forest')}/model"
        model.write().session(spark).save(model_path)
        load_and_cache_trees(spark, model, model_path)
    assembler, forest = model.stages
    trees = _tree_cache[model]
    max_depth = forest.getMaxDepth()
    take = partial(
        np.take, mode="wrap"
    )  # Fastest mode; safe because all indices are in bounds.

    @arrow_udf("prediction int, probability double")
    def predict_batch(*features: pa.Array) -> pa.Array:
        values = np.concatenate(
            [column.to_numpy(zero_copy_only=False) for column in features]
        )
        if np.isnan(values).any():
            raise ValueError("a row to be scored has a null or NaN feature")
        n_rows = len(features[0])
        row_indices = np.arange(n_rows)
        votes = np.zeros((n_rows, 2))
        for feature, threshold, children, probs in trees:
            offsets = feature * n_rows
            node = np.zeros(n_rows, np.intp)
            for _ in range(max_depth):
                goes_right = take(values, take(offsets, node) + row_indices) > take(
                    threshold, node
                )
                node = take(children, 2 * node + goes_right)
            votes += probs.take(node, axis=0)
        if not votes.any(axis=1).all():
            raise ValueError("no tree of the forest has seen a training row")
        outputs = [
            votes.argmax(axis=1).astype(np.int32),
            votes.max(axis=1) / votes.sum(axis=1),
        ]
        return pa.StructArray.from_arrays(outputs, names=["prediction", "probability"])

    return predict_batch(
        *[col(name).cast("double") for name in assembler.getInputCols()]
    )
