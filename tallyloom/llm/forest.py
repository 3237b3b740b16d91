"""A random forest trained with Spark ML and stored as NumPy arrays for inference during a scan."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.storage.scratch import scratch_folder


@dataclass(frozen=True)
class RandomForest:
    """Flattened nodes of all trees. A row goes `left` unless its `feature` exceeds `threshold`.

    A leaf is its own child, and its `value` is the fraction of positive examples in it.
    """

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return each feature row's positive-class probability, averaged over the trees."""
        nodes = np.tile(self.roots, (len(features), 1))
        while True:
            go_right = (
                np.take_along_axis(features, self.feature[nodes], axis=1)
                > self.threshold[nodes]
            )
            children = np.where(go_right, self.right[nodes], self.left[nodes])
            if np.array_equal(children, nodes):
                return self.value[nodes].mean(axis=1)
            nodes = children


def fit_forest(
    examples: DataFrame, num_trees: int, max_depth: int, seed: int = 0
) -> RandomForest:
    """Train a random forest on `features` (an array of doubles) and `label` (0 or 1).

    With binary labels, regression trees split exactly like Gini trees and predict the probability.
    """
    # Import lazily: Spark ML is slow to load, and executors do not need it for inference.
    from pyspark.ml.functions import array_to_vector
    from pyspark.ml.regression import RandomForestRegressor

    regressor = RandomForestRegressor(
        numTrees=num_trees, maxDepth=max_depth, seed=seed, maxMemoryInMB=32
    )
    model = regressor.fit(examples.withColumn("features", array_to_vector("features")))
    with scratch_folder(examples.sparkSession) as scratch_dir:
        model.save(f"{scratch_dir}/forest")
        model_data = examples.sparkSession.read.parquet(f"{scratch_dir}/forest/data")
        nodes = sorted(model_data.select("treeID", F.col("nodeData.*")).collect())

    node_index = {(node.treeID, node.id): i for i, node in enumerate(nodes)}
    return RandomForest(
        roots=np.array([i for i, node in enumerate(nodes) if node.id == 0]),
        feature=np.array([max(node.split.featureIndex, 0) for node in nodes]),
        threshold=np.array(
            [(node.split.leftCategoriesOrThreshold or [0.0])[0] for node in nodes]
        ),
        left=np.array(
            [node_index.get((n.treeID, n.leftChild), i) for i, n in enumerate(nodes)]
        ),
        right=np.array(
            [node_index.get((n.treeID, n.rightChild), i) for i, n in enumerate(nodes)]
        ),
        value=np.array([node.prediction for node in nodes]),
    )
