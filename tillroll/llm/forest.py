"""A random forest trained with Spark ML and exported to flat arrays for inference in any task."""

from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame

from tillroll.storage.scratch import new_scratch_path


@dataclass(frozen=True)
class Forest:
    """The nodes of all trees as flat arrays.

    A leaf's child indices point to itself. ``shares`` is each node's fraction of positive examples.
    """

    roots: np.ndarray
    features: np.ndarray
    thresholds: np.ndarray
    lower: np.ndarray
    upper: np.ndarray
    shares: np.ndarray

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        """Return each feature row's positive-class probability, averaged over the trees."""
        nodes = np.tile(self.roots, (len(rows), 1))
        while (self.lower[nodes] != nodes).any():
            values = np.take_along_axis(rows, self.features[nodes], axis=1)
            nodes = np.where(
                values <= self.thresholds[nodes], self.lower[nodes], self.upper[nodes]
            )
        return self.shares[nodes].mean(axis=1)


def fit_forest(training_df: DataFrame, n_trees: int, max_depth: int) -> Forest:
    """Fit a random forest on a ``features`` array column and a binary (0 or 1) ``label``."""
    spark = training_df.sparkSession
    classifier = RandomForestClassifier(numTrees=n_trees, maxDepth=max_depth, seed=1)
    model_path = new_scratch_path(spark, "forest")
    classifier.fit(
        training_df.withColumn("features", array_to_vector("features"))
    ).save(model_path)
    nodes = (
        spark.read.parquet(f"{model_path}/data")
        .select("treeID", "nodeData.*")
        .selectExpr(
            "treeID",
            "id",
            "greatest(split.featureIndex, 0) AS feature",
            "coalesce(get(split.leftCategoriesOrThreshold, 0), 0) AS threshold",
            "if(leftChild < 0, 0, leftChild - id) AS to_lower",
            "if(rightChild < 0, 0, rightChild - id) AS to_upper",
            "1 - impurityStats[0] / aggregate(impurityStats, 0D, (a, b) -> a + b) AS share",
        )
        .toArrow()
        .sort_by([("treeID", "ascending"), ("id", "ascending")])
    )
    _, ids, features, thresholds, left_offset, right_offset, probs = map(
        np.array, nodes.columns
    )
    idx = np.arange(len(ids))
    return Forest(
        idx[ids == 0],
        features,
        thresholds,
        idx + left_offset,
        idx + right_offset,
        probs,
    )
