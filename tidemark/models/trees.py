"""Gradient-boosted trees and random forests for datasets too large for MLlib, which shuffles every node's histogram.

Binning, gains, leaf values and hyperparameter semantics match MLlib. Seeded row and feature sampling does not.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark import RDD, Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.files import path_exists
from tidemark.models.binning import (
    NUM_BINS,
    BinnedRows,
    Block,
    materialize_blocks,
    vector_values,
)
from tidemark.models.growth import AGGREGATED_LEVELS, BINS_PER_PASS, TreeGrower
from tidemark.models.nodes import NODE_DTYPE, Routes, TreeParams
from tidemark.models.wide_growth import WideTreeGrower, uses_full_histograms
from tidemark.operators import batches
from tidemark.session import run_concurrently, get_shared_dir

Hyperparameters = dict[str, int | float]

# Boosting intervals, in trees, for re-caching the residuals and for truncating their lineage.
TREES_PER_UPDATE = 5
TREES_PER_CHECKPOINT = 50

# Re-caching residuals copies all features, so for wide rows the interval grows to one tree per this many features.
_FEATURES_PER_WAITING_TREE = 25


@dataclass(frozen=True)
class TreeSum:
    """A model that predicts the sum of its trees' leaf values."""

    trees: list[np.ndarray]

    @classmethod
    def of(cls, trees: list[np.ndarray], edges: np.ndarray) -> "TreeSum":
        """Build a model from trees trained on binned features, converting bin indices to split thresholds."""
        trees = [nodes.copy() for nodes in trees]
        for nodes in trees:
            nodes["cut"] = edges[nodes["column"], nodes["cut"].astype(np.intp)]
        return cls(trees)

    def gains(self, num_features: int) -> np.ndarray:
        """Return each feature's total split gain, measured as the reduction in the sum of squared errors."""
        return sum(
            np.bincount(nodes["column"], nodes["gain"], num_features)
            for nodes in self.trees
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Add a ``prediction`` column computed from the ``features`` vector, as an MLlib model does."""
        routes = Routes.of(self.trees, binned=False)

        @F.arrow_udf("double")
        def predict(features: pa.Array) -> pa.Array:
            feature_matrix = np.ascontiguousarray(batches.to_matrix(features).T)
            return pa.array(
                routes.summed_values(feature_matrix, np.arange(len(features)))
            )

        return df.withColumn("prediction", predict(vector_values("features")))

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write a Parquet table with one row per node."""
        nodes = np.concatenate(self.trees)
        tree_sizes = list(map(len, self.trees))
        ids = {
            "tree": np.arange(len(tree_sizes)).repeat(tree_sizes),
            "node": np.hstack(list(map(np.arange, tree_sizes))),
        }
        table = pa.table(ids | {name: nodes[name].copy() for name in NODE_DTYPE.names})
        spark.createDataFrame(table).write.parquet(f"{folder}/nodes")

    @staticmethod
    def is_saved_in(spark: SparkSession, folder: str) -> bool:
        return path_exists(spark, f"{folder}/nodes")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "TreeSum":
        table = (
            spark.read.parquet(f"{folder}/nodes")
            .toArrow()
            .sort_by([("tree", "ascending"), ("node", "ascending")])
        )
        nodes = np.empty(len(table), NODE_DTYPE)
        for name in NODE_DTYPE.names:
            nodes[name] = table[name].to_numpy()
        return cls(np.split(nodes, batches.find_group_starts(table, ["tree"])[1:]))


def predict_by_group(
    models_by_group: Sequence[Sequence[TreeSum]], group_col: Column
) -> Column:
    """Return an array column of predictions for ``features``, one per model in the group indexed by ``group_col``."""
    routes = [
        [Routes.of(model.trees, binned=False) for model in group_models]
        for group_models in models_by_group
    ]

    @F.arrow_udf("array<double>")
    def predict(group_ids: pa.Array, features: pa.Array) -> pa.Array:
        feature_matrix = np.ascontiguousarray(batches.to_matrix(features).T)
        predictions = np.full((len(features), len(routes[0])), np.nan)
        for group_id, group_routes in enumerate(routes):
            row_indices = np.flatnonzero(batches.to_vector(group_ids) == group_id)
            predictions[row_indices] = np.column_stack(
                [
                    trees.summed_values(feature_matrix, row_indices)
                    for trees in group_routes
                ]
            )
        return batches.from_matrix(predictions)

    return predict(group_col, vector_values("features"))


def boost(spark: SparkSession, rows: BinnedRows, settings: Hyperparameters) -> TreeSum:
    """Fit gradient-boosted trees with squared loss. Every tree except the first is scaled by the learning rate."""
    tree_params = build_boosted_tree_params(settings)
    blocks = rows.blocks
    trees = []
    num_applied = 0
    wide_grower = (
        WideTreeGrower() if rows.by_row and uses_full_histograms(tree_params) else None
    )
    update_interval = max(
        TREES_PER_UPDATE, len(rows.edges) // _FEATURES_PER_WAITING_TREE
    )
    try:
        for tree_id in range(settings["trees"]):
            if tree_id - num_applied == update_interval:
                updated_blocks = blocks.map(
                    partial(
                        _with_residuals,
                        spark.sparkContext.broadcast(Routes.of(trees[num_applied:])),
                    )
                )
                if (
                    tree_id // TREES_PER_CHECKPOINT
                    > num_applied // TREES_PER_CHECKPOINT
                ):
                    get_shared_dir(spark)
                    updated_blocks.checkpoint()
                stale_blocks, blocks, num_applied = (
                    blocks,
                    materialize_blocks(updated_blocks),
                    tree_id,
                )
                _unpersist_unless_shared(stale_blocks, rows)
            grower = TreeGrower(
                tree_params, len(rows.edges), Routes.of(trees[num_applied:])
            )
            rate = settings["learning_rate"] if trees else 1
            nodes = (
                wide_grower.next_tree(grower, blocks, tree_id, rate)
                if wide_grower
                else grower.trees(blocks, [tree_id])[0]
            )
            nodes["value"] *= rate
            trees.append(nodes)
    finally:
        _unpersist_unless_shared(blocks, rows)
    return TreeSum.of(trees, rows.edges)


def bag(spark: SparkSession, rows: BinnedRows, settings: Hyperparameters) -> TreeSum:
    """Fit a random forest that averages trees trained on bootstrap samples."""
    grower = TreeGrower(_build_tree_params(settings, None), len(rows.edges))
    num_trees = settings["trees"]
    max_histograms = 2 ** max(min(settings["max_depth"], AGGREGATED_LEVELS) - 2, 0)
    trees_per_batch = max(
        1, BINS_PER_PASS // (max_histograms * grower.width * NUM_BINS)
    )
    if grower.is_narrow:
        # These trees retain no histograms between levels, so any number of them can be queued for a pass.
        trees_per_batch = max(trees_per_batch, math.ceil(num_trees / 2))
    jobs = [
        partial(grower.trees, rows.blocks, tree_ids)
        for tree_ids in batched(range(num_trees), trees_per_batch)
    ]
    # Executors build histograms for one batch of trees while splits are chosen for another.
    trees = [nodes for batch in run_concurrently(spark, jobs, 2) for nodes in batch]
    for nodes in trees:
        nodes["value"] /= num_trees
    return TreeSum.of(trees, rows.edges)


def build_boosted_tree_params(settings: Hyperparameters) -> TreeParams:
    return _build_tree_params(settings, settings.get("row_share", 1.0))


def _build_tree_params(
    settings: Hyperparameters, row_share: float | None
) -> TreeParams:
    return TreeParams(
        settings["max_depth"],
        settings.get("min_leaf_rows", 1),
        settings.get("column_share", 1.0),
        row_share,
    )


def _with_residuals(trees: Broadcast, block: Block) -> Block:
    key, bins, labels = block
    return key, bins, labels - trees.value.summed_values(bins, np.arange(len(labels)))


def _unpersist_unless_shared(blocks: RDD, shared_rows: BinnedRows) -> None:
    if blocks is not shared_rows.blocks:
        blocks.unpersist()
