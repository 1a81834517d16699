"""A decision forest stored as a flat table of nodes, with scoring by majority vote.

Nodes use binary heap numbering: from node ``n`` a row goes to ``2n`` if its feature value is at most the
threshold, and otherwise (including NaN) to ``2n + 1``. Leaves have feature index -1.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_position,
    arrow_udf,
    col,
    expr,
    greatest,
    shiftright,
)

from rotorwatch.domain import FEATURES, STATES
from rotorwatch.functions.columns import evaluate_once
from rotorwatch.sources import folders
from rotorwatch.sources.tables import SCHEMAS

LEAF = -1
NODE_COLUMNS = ["tree_no", "node_no", "feature_no", "threshold", "state"]
VOTE_COLUMNS = [f"votes_{state}" for state in STATES]

# A forest is copied to every task, so its size is capped: this is 128 full trees of depth 12, about 50 MB.
MAX_NODES = 1 << 20
VOTE_BITS = 21

# Forests up to this size are inlined as a SQL expression. Larger ones take too long to plan and are scored in NumPy.
MAX_INLINE_NODES = 2048


def collect_nodes(nodes: DataFrame) -> pd.DataFrame:
    """Collect one model's nodes to the driver, enforcing a size limit so that they fit in memory."""
    table = nodes.coalesce(1).limit(MAX_NODES + 1).toArrow()
    if not 0 < table.num_rows <= MAX_NODES:
        raise ValueError(f"a forest must have between 1 and {MAX_NODES} nodes")
    return table.to_pandas()


def _to_list_array(values: pa.Array, list_size: int) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(0, len(values) + 1, list_size, dtype=np.int32), values
    )


@dataclass(frozen=True, eq=False)
class Forest:
    """Forest nodes as parallel arrays. ``children`` holds two array indices per node; a leaf points to itself."""

    tree_no: np.ndarray
    node_no: np.ndarray
    feature_no: np.ndarray
    threshold: np.ndarray
    state: np.ndarray
    children: np.ndarray

    @classmethod
    def from_nodes(cls, nodes: pd.DataFrame) -> Self:
        """Build a forest from a node table, raising ``ValueError`` if the model is malformed."""
        tree_no, node_no, feature_no, threshold, state = (
            nodes[name].to_numpy() for name in NODE_COLUMNS
        )
        index = pd.MultiIndex.from_arrays([tree_no, node_no])
        if not index.is_unique:
            raise ValueError("the forest lists a node twice")
        child_ids = [
            np.where(feature_no == LEAF, node_no, 2 * node_no + offset)
            for offset in (0, 1)
        ]
        children = np.column_stack(
            [
                index.get_indexer(pd.MultiIndex.from_arrays([tree_no, ids]))
                for ids in child_ids
            ]
        )
        if (children < 0).any() or (node_no == 1).sum() != len(np.unique(tree_no)):
            raise ValueError("the forest lacks a root or a child")
        if not (
            np.isin(state, STATES).all()
            and np.isin(feature_no, range(LEAF, len(FEATURES))).all()
        ):
            raise ValueError("the forest names an unknown state or feature")
        return cls(tree_no, node_no, feature_no, threshold, state, children.ravel())

    @classmethod
    def from_table(cls, saved_forests: DataFrame, model_name: str) -> Self:
        """Load the named model from a table of saved forests."""
        nodes = saved_forests.where(col("model_name") == model_name).select(
            *NODE_COLUMNS
        )
        return cls.from_nodes(collect_nodes(nodes))

    @classmethod
    def load(cls, spark: SparkSession, model_folder: str) -> Self:
        """Load the latest model version from a folder."""
        nodes = spark.read.schema(SCHEMAS["saved_forests"]).parquet(
            folders.get_latest_version(spark, model_folder)
        )
        return cls.from_nodes(collect_nodes(nodes))

    def save(
        self, spark: SparkSession, model_folder: str, model_name: str = "core"
    ) -> None:
        """Save this model as the latest version, which :meth:`load` returns. Earlier versions are retained."""
        folders.publish_version(
            spark,
            model_folder,
            self.to_table(spark, model_name).coalesce(1).write.parquet,
        )

    def nodes(self) -> pd.DataFrame:
        """Return a pandas DataFrame with one row per node."""
        return pd.DataFrame({name: getattr(self, name) for name in NODE_COLUMNS})

    def to_table(self, spark: SparkSession, model_name: str) -> DataFrame:
        """Return the nodes as a DataFrame with the ``saved_forests`` schema."""
        nodes = self.nodes().assign(model_name=model_name)[
            ["model_name", *NODE_COLUMNS]
        ]
        return spark.createDataFrame(
            pa.Table.from_pandas(nodes), SCHEMAS["saved_forests"]
        )

    def _walk(self, columns: tuple[pa.Array, ...]) -> np.ndarray:
        """Return the leaf's array index for each tree and row. Traversal is level by level, vectorised over rows."""
        row_indices = np.arange(len(columns[0]))
        values = np.concatenate(
            [column.to_numpy(zero_copy_only=False) for column in columns]
        )
        feature_offsets = np.maximum(self.feature_no, 0).astype(np.intp) * len(
            row_indices
        )
        leaves = []
        for root in np.flatnonzero(self.node_no == 1):
            node_indices = np.full(len(row_indices), root)
            for _ in range(
                int(self.node_no[self.tree_no == self.tree_no[root]].max()).bit_length()
                - 1
            ):
                goes_left = (
                    values[feature_offsets[node_indices] + row_indices]
                    <= self.threshold[node_indices]
                )
                node_indices = self.children[2 * node_indices + ~goes_left]
            leaves.append(node_indices)
        return np.stack(leaves)

    def _tree_sql(self, index: int) -> str:
        if self.feature_no[index] == LEAF:
            return f"{1 << VOTE_BITS * int(self.state[index])}L"
        left, right = (
            self._tree_sql(child) for child in self.children[2 * index : 2 * index + 2]
        )
        return f"if(`{FEATURES[self.feature_no[index]]}` <= {float(self.threshold[index])!r}D, {left}, {right})"

    def _tally(self) -> Column:
        """Return the vote counts for all states, packed into one BIGINT with ``VOTE_BITS`` bits each."""
        if len(self.node_no) <= MAX_INLINE_NODES:
            # Sum with a higher-order function, as the generated code for all trees is too long to be JIT-compiled.
            trees_sql = ", ".join(
                self._tree_sql(root) for root in np.flatnonzero(self.node_no == 1)
            )
            return expr(
                f"aggregate(array({trees_sql}), 0L, (tally, vote) -> tally + vote)"
            )

        @arrow_udf("long")
        def forest_tally(*columns: pa.Array) -> pa.Array:
            packed_votes = 1 << VOTE_BITS * self.state.astype(np.int64)
            return pa.array(packed_votes[self._walk(columns)].sum(axis=0))

        return forest_tally(*FEATURES)

    def with_votes(self, rows: DataFrame, name: str = "state") -> DataFrame:
        """Score rows of the six features, adding each state's vote count and the predicted state as column ``name``.

        Ties go to the lowest state.
        """
        votes = [
            shiftright("tally", VOTE_BITS * state) % (1 << VOTE_BITS)
            for state in STATES
        ]
        prediction = array_position(array(*votes), greatest(*votes)) - 1
        output_cols = dict(
            zip(
                [*VOTE_COLUMNS, name],
                (column.cast("int") for column in [*votes, prediction]),
            )
        )
        return (
            rows.select("*", evaluate_once(self._tally().alias("tally")))
            .withColumns(output_cols)
            .drop("tally")
        )

    def predict(self, rows: DataFrame, name: str = "state") -> DataFrame:
        """Add the state with the most votes as column ``name``."""
        return self.with_votes(rows, name).drop(*VOTE_COLUMNS)

    def leaves(self) -> Column:
        """Return an array column with the ``tree_no`` and ``node_no`` of the leaf that a row reaches in each tree."""

        @arrow_udf("ARRAY<STRUCT<tree_no: BIGINT, node_no: BIGINT>>")
        def forest_leaves(*columns: pa.Array) -> pa.Array:
            leaf_indices = self._walk(columns)
            flat_indices = leaf_indices.T.ravel()
            fields = [
                pa.array(ids[flat_indices], pa.int64())
                for ids in (self.tree_no, self.node_no)
            ]
            return _to_list_array(
                pa.StructArray.from_arrays(fields, ["tree_no", "node_no"]),
                len(leaf_indices),
            )

        return forest_leaves(*FEATURES)
