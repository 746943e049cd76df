"""Convert trained trees to a standard MLlib model via MLlib's persistence format."""

import json
from collections.abc import Sequence

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import VectorAssembler

from candlewick.execution import run_concurrently
from candlewick.operators.forest_growth import Node
from candlewick.operators.forest_samples import BaggedSamples
from candlewick.operators.votes import load_and_cache_trees
from candlewick.sources.tables import small_table
from candlewick.storage import scratch_folder, write_bytes

_TREE_SCHEMA = "treeID int, metadata string, weights double"
_NODE_SCHEMA = (
    "treeID int, nodeData struct<id int, prediction double, impurity double,"
    " impurityStats array<double>, rawCount long, gain double, leftChild int, rightChild int,"
    " split struct<featureIndex int, leftCategoriesOrThreshold array<double>, numCategories int>>"
)


def build_pipeline_model(
    roots: list[Node],
    samples: BaggedSamples,
    features: Sequence[str],
    forest: RandomForestClassifier,
) -> PipelineModel:
    """Build the model that fitting `forest` on these features would produce, from trained trees."""
    spark = samples.spark
    model_dir = scratch_folder(samples.spark, "forest")
    stage_dir = f"{model_dir}/stages/forest"
    settings = {
        p.name: forest.getOrDefault(p) for p in forest.params if forest.isSet(p)
    }
    tree_params = {
        name: settings[name] for name in ("maxDepth", "minInstancesPerNode", "seed")
    }

    def build_metadata(model_type: str, uid: str, params: dict, **sizes: int) -> str:
        model = {
            "class": f"org.apache.spark.ml.classification.{model_type}ClassificationModel"
        }
        header = {"uid": uid, "timestamp": 0, "sparkVersion": spark.version}
        return json.dumps(
            {**model, **header, "paramMap": params, "defaultParamMap": {}, **sizes}
        )

    trees = [
        (n, build_metadata("DecisionTree", f"dtc_{n}", tree_params), 1.0)
        for n in range(len(roots))
    ]
    nodes = [
        (tree, node)
        for tree, root in enumerate(roots)
        for node in _flatten_tree(root, 0, samples.thresholds)
    ]
    sizes = {"numFeatures": len(features), "numClasses": 2, "numTrees": len(roots)}
    metadata = build_metadata("RandomForest", forest.uid, settings, **sizes)
    write_bytes(spark, f"{stage_dir}/metadata/part-00000", metadata.encode())
    run_concurrently(
        spark,
        lambda: small_table(spark, trees, _TREE_SCHEMA).write.parquet(
            f"{stage_dir}/treesMetadata"
        ),
        lambda: small_table(spark, nodes, _NODE_SCHEMA).write.parquet(
            f"{stage_dir}/data"
        ),
    )
    assembler = VectorAssembler(
        inputCols=list(features), outputCol=forest.getFeaturesCol()
    )
    forest_model = RandomForestClassificationModel.read().session(spark).load(stage_dir)
    model = PipelineModel([assembler, forest_model])
    load_and_cache_trees(spark, model, model_dir)
    return model


def _flatten_tree(
    node: Node, node_id: int, thresholds: list[np.ndarray]
) -> list[tuple]:
    """Flatten a subtree with preorder IDs, merging sibling leaves that predict the same class."""
    n_rows = sum(node.counts)
    prediction = float(node.counts[1] > node.counts[0])
    p_down, p_up = (count / max(n_rows, 1) for count in node.counts)
    node_data = (
        node_id,
        prediction,
        1 - p_down * p_down - p_up * p_up,
        node.counts,
        int(n_rows),
    )
    if node.children:
        left = _flatten_tree(node.children[0], node_id + 1, thresholds)
        right = _flatten_tree(node.children[1], node_id + 1 + len(left), thresholds)
        (left_id, left_prediction, *_), (right_id, right_prediction, *_) = (
            left[0],
            right[0],
        )
        if len(left) + len(right) > 2 or left_prediction != right_prediction:
            split = (node.feature, [float(thresholds[node.feature][node.last_bin])], -1)
            return [(*node_data, node.gain, left_id, right_id, split), *left, *right]
    return [(*node_data, -1.0, -1, -1, (-1, [], -1))]
