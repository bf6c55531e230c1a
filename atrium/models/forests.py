"""Predictions from a fitted random forest with its trees truncated to smaller depths."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atrium.sources.files import escape_glob
from atrium.sources.workspace import create_scratch_folder


def predict_at_depths(
    forest: RandomForestRegressionModel,
    df: DataFrame,
    depths: Sequence[int],
    output_col: str,
) -> DataFrame:
    """Add array column ``output_col`` with the forest's prediction when truncated at each depth."""
    spark = df.sparkSession
    leaf_predictions_bc = spark.sparkContext.broadcast(
        _get_leaf_predictions(spark, forest, depths)
    )

    @F.pandas_udf("array<double>")
    def average_tree_predictions(leaf_indices: pd.Series) -> pd.Series:
        indices_by_tree = np.stack(leaf_indices.to_numpy()).astype(np.int64).T
        total = sum(
            predictions[indices]
            for predictions, indices in zip(leaf_predictions_bc.value, indices_by_tree)
        )
        return pd.Series(list(total / len(indices_by_tree)))

    leaf_indices_df = forest.transform(
        df, {forest.leafCol: output_col, forest.predictionCol: ""}
    )
    return leaf_indices_df.withColumn(
        output_col, average_tree_predictions(vector_to_array(output_col))
    )


def _get_leaf_predictions(
    spark: SparkSession, forest: RandomForestRegressionModel, depths: Sequence[int]
) -> list[np.ndarray]:
    """Return a (leaves, depths) array of predictions for each tree.

    Each entry is the prediction of the deepest node on the path to that leaf within that depth.
    Only a saved model exposes the predictions of internal nodes. Its node ids are in preorder.
    """

    def compute_tree_predictions(nodes: pd.DataFrame) -> pd.DataFrame:
        nodes = nodes.sort_values("id")
        children = nodes[["leftChild", "rightChild"]].to_numpy()
        is_leaf = children[:, 0] < 0
        node_depths = np.zeros(len(nodes), int)
        frontier = np.array([0])
        while len(parents := frontier[~is_leaf[frontier]]):
            frontier = children[parents].ravel()
            node_depths[frontier] = node_depths[parents[0]] + 1
        ids_within_depth = np.where(
            node_depths[:, None] <= depths, np.arange(len(nodes))[:, None], 0
        )
        predictions = nodes.prediction.to_numpy()[
            np.maximum.accumulate(ids_within_depth)[is_leaf]
        ]
        return pd.DataFrame(
            {"tree": [nodes.treeID.iloc[0]], "leaves": [predictions.tobytes()]}
        )

    model_path = f"{create_scratch_folder(spark)}/forest"
    forest.save(model_path)
    trees_df = (
        spark.read.parquet(escape_glob(f"{model_path}/data"))
        .select("treeID", "nodeData.*")
        .select("treeID", "id", "prediction", "leftChild", "rightChild")
        .groupBy("treeID")
        .applyInPandas(compute_tree_predictions, "tree int, leaves binary")
    )
    return [
        np.frombuffer(leaf_bytes).reshape(-1, len(depths))
        for _, leaf_bytes in sorted(trees_df.collect())
    ]
