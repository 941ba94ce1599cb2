"""Loaders for the artifacts of an externally trained model: encoders, scaler, input features and trees.

These tables hold model parameters. They are loaded once on the driver and sent with the scoring query,
which avoids joins and shuffles.
"""

from collections import defaultdict
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple, Self

import numpy as np
from pyspark.sql import Row, SparkSession

from parcelcast.runtime import run_concurrently
from parcelcast.schema import CODED_CATEGORIES, MEASURES
from parcelcast.sources import files
from parcelcast.sources.fitted import ArtifactError
from parcelcast.sources.tables import read_table, table_path

MAX_ARTIFACT_ROWS = 1_000_000
LEAF = "leaf"

Encoders = dict[str, dict[str, int]]
Scaler = dict[str, tuple[float, float]]


def load_encoders(spark: SparkSession, folder: str) -> Encoders:
    """Load the category-to-code mapping for each label-encoded column."""
    encoders = defaultdict(dict)
    for row in _load(spark, folder, "saved_encoders"):
        encoders[row.column_name][row.category] = row.code
    return _select_required_entries(encoders, CODED_CATEGORIES, "encoder")


def load_scaler(spark: SparkSession, folder: str) -> Scaler:
    """Load the ``(center, spread)`` scaling parameters for each measure."""
    scaler = {
        row.column_name: (row.center, row.spread)
        for row in _load(spark, folder, "saved_scaler")
    }
    return _select_required_entries(scaler, MEASURES, "scaling")


def load_inputs(spark: SparkSession, folder: str) -> list[str]:
    """Load the input feature names in the order the model expects."""
    rows = _load(spark, folder, "saved_model_inputs")
    return [row.feature for row in sorted(rows, key=lambda row: row.input_no)]


class SavedTrees(NamedTuple):
    """The nodes of all trees as parallel arrays. Both child indices of a leaf point to the leaf itself."""

    roots: np.ndarray
    depth: int
    tested: list[str]
    thresholds: np.ndarray
    children: np.ndarray
    leaf_values: np.ndarray


def load_trees(spark: SparkSession, folder: str) -> SavedTrees:
    """Load the model's tree nodes and resolve child references to array indices."""
    nodes = sorted(
        _load(spark, folder, "saved_model_nodes"),
        key=lambda node: (node.tree_no, node.node_no),
    )
    node_indices = {
        (node.tree_no, node.node_no): index for index, node in enumerate(nodes)
    }

    def get_child_indices(node: Row) -> list[int]:
        child_ids = (
            (node.node_no,) * 2
            if node.feature == LEAF
            else (node.yes_node, node.no_node)
        )
        return [node_indices[node.tree_no, child_id] for child_id in child_ids]

    children = np.array([get_child_indices(node) for node in nodes])
    is_leaf = np.array([node.feature == LEAF for node in nodes])
    frontier = roots = np.flatnonzero([node.node_no == 0 for node in nodes])
    depth = 0
    while not is_leaf[frontier].all():
        frontier = np.unique(children[frontier])
        depth = depth + 1
        if depth > len(nodes):
            raise ArtifactError("a path through the saved trees never reaches a leaf")
    thresholds, leaf_values = np.array(
        [(node.split_at, node.leaf_value) for node in nodes]
    ).T
    return SavedTrees(
        roots,
        depth,
        [node.feature for node in nodes],
        thresholds,
        children,
        leaf_values,
    )


@dataclass(frozen=True)
class SavedModel:
    """All model artifacts required for scoring."""

    encoders: Encoders
    scaler: Scaler
    inputs: list[str]
    trees: SavedTrees

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load the four artifact tables, or raise :class:`ArtifactError` if anything is missing."""
        loaders = (load_encoders, load_scaler, load_inputs, load_trees)
        return cls(
            *run_concurrently(
                spark, *(partial(loader, spark, folder) for loader in loaders)
            )
        )


def _load(spark: SparkSession, folder: str, table: str) -> list[Row]:
    if not files.exists(spark, table_path(folder, table)):
        raise ArtifactError(f"{table} is missing from {folder}")
    rows = read_table(spark, folder, table).take(MAX_ARTIFACT_ROWS + 1)
    if not 0 < len(rows) <= MAX_ARTIFACT_ROWS:
        raise ArtifactError(f"{table} must have from 1 to {MAX_ARTIFACT_ROWS} rows")
    return rows


def _select_required_entries(
    entries: dict, required_cols: tuple[str, ...], artifact_type: str
) -> dict:
    if missing_cols := [name for name in required_cols if name not in entries]:
        raise ArtifactError(f"no saved {artifact_type} for {', '.join(missing_cols)}")
    return {name: entries[name] for name in required_cols}
