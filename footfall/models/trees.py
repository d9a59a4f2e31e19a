"""Score rows with fitted tree ensembles, and serialize the ensembles to and from a node table.

A node table has `node_id`, `model`, `tree_id`, `left_id`, `right_id`, `component` (1-based), `threshold`,
`cover`, `impurity` and `leaf_value`. A row goes left if its component is at most the threshold.
Node IDs only need to be unique within their tree.
"""

from __future__ import annotations

import warnings
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, fields, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.numeric import predicted_label
from footfall.functions.vectors import apply_model, take_unchecked, sigmoid
from footfall.models.base import with_probability
from footfall.models.shards import ArrayModel

# Forests average their leaf values to get a probability; boosted trees sum theirs to get log-odds.
FOREST, BOOSTED = "forest", "boosted"

MAX_STORED_NODES = 5_000_000

# Up to this depth, evaluating every split on whole columns is cheaper than looking up each row's split.
_COLUMNWISE_LEVELS = 5


@dataclass(frozen=True, eq=False)
class Trees:
    """Binary trees stored as parallel arrays with one entry per node, plus the root index of each tree.

    The right child is stored at `left + 1`. A leaf is its own left child and has an infinite threshold,
    so further traversal steps from a leaf are no-ops.
    """

    roots: np.ndarray
    left: np.ndarray
    component: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    cover: np.ndarray
    impurity: np.ndarray

    @classmethod
    def leaf(cls, value: float) -> Trees:
        """Create a single-leaf tree that predicts `value` for every row."""
        return cls(*(np.array([entry]) for entry in (0, 0, 0, np.inf, value, 1.0, 0.0)))

    @classmethod
    def join(cls, ensembles: Sequence[Trees]) -> Trees:
        offsets = np.cumsum([0, *(len(ensemble.left) for ensemble in ensembles[:-1])])

        def concat_field(name: str) -> np.ndarray:
            arrays = [getattr(ensemble, name) for ensemble in ensembles]
            return np.concatenate(
                list(map(np.add, arrays, offsets))
                if name in ("roots", "left")
                else arrays
            )

        return cls(*(concat_field(field.name) for field in fields(cls)))

    @property
    def is_leaf(self) -> np.ndarray:
        return self.left == np.arange(len(self.left))

    def leaves(self, vectors: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the leaf index of each row, one array per tree."""
        traversal = TreeTraversal(self, np.ascontiguousarray(vectors.T))
        row_ids = np.arange(len(vectors))
        return (traversal.finish(traversal.start(root), row_ids) for root in self.roots)

    def total(
        self, vectors: np.ndarray, base_score: np.ndarray | float = 0.0
    ) -> np.ndarray:
        """Return `base_score` plus the sum of each row's leaf values across all trees."""
        scores = np.zeros(len(vectors)) + base_score
        for leaf_ids in self.leaves(vectors):
            scores += take_unchecked(self.value, leaf_ids)
        return scores

    def cut(self, num_trees: int, max_depth: int | None) -> Trees:
        """Return the first `num_trees` trees truncated to `max_depth`. For scoring only: unreachable nodes remain."""
        roots = self.roots[:num_trees]
        frontier, depth = roots, 0
        while len(frontier) and depth != max_depth:
            frontier = (
                self.left[frontier[self.left[frontier] != frontier], None] + [0, 1]
            ).ravel()
            depth = depth + 1
        if not len(frontier):
            return replace(self, roots=roots)
        left = self.left.copy()
        threshold = self.threshold.copy()
        left[frontier], threshold[frontier] = frontier, np.inf
        return replace(self, roots=roots, left=left, threshold=threshold)

    def tree_numbers(self) -> np.ndarray:
        """Return the 0-based tree index of each node."""
        node_to_tree = np.empty_like(self.left)
        frontier = self.roots
        tree_ids = np.arange(len(self.roots))
        while len(frontier):
            node_to_tree[frontier] = tree_ids
            is_split = self.left[frontier] != frontier
            frontier = (self.left[frontier[is_split], None] + [0, 1]).ravel()
            tree_ids = tree_ids[is_split].repeat(2)
        return node_to_tree


class TreeTraversal:
    """Vectorized tree traversal. `columns` is the transposed feature matrix, with shape (components, rows)."""

    def __init__(self, trees: Trees, columns: np.ndarray) -> None:
        self._trees = trees
        self._columns = columns
        self._is_split = ~trees.is_leaf
        self._column_start = trees.component.astype(np.intp) * columns.shape[1]

    def start(self, root: int) -> np.ndarray:
        """Traverse the top levels of one tree and return the node that each row reaches."""
        frontier: list[int] = []
        indices = self._place_among(frontier, int(root), _COLUMNWISE_LEVELS)
        return (
            take_unchecked(np.array(frontier), indices)
            if len(frontier) > 1
            else np.full(self._columns.shape[1], root)
        )

    def finish(self, nodes: np.ndarray, row_ids: np.ndarray) -> np.ndarray:
        """Advance each row from its current node to a leaf, updating `nodes` in place."""
        active = np.flatnonzero(take_unchecked(self._is_split, nodes))
        trees = self._trees
        node = take_unchecked(nodes, active)
        row = take_unchecked(row_ids, active)
        while len(node):
            goes_right = take_unchecked(
                self._columns, take_unchecked(self._column_start, node) + row
            ) > take_unchecked(trees.threshold, node)
            node = np.add(take_unchecked(trees.left, node), goes_right, dtype=np.intp)
            # Rows that reached a leaf stay in the arrays until there are enough to make compaction worthwhile.
            is_split = take_unchecked(self._is_split, node)
            if np.count_nonzero(is_split) <= len(node) // 2:
                nodes[active] = node
                pending = np.flatnonzero(is_split)
                node = take_unchecked(node, pending)
                active = take_unchecked(active, pending)
                row = take_unchecked(row, pending)
        return nodes

    def _place_among(self, frontier: list[int], node: int, depth: int) -> np.ndarray:
        """Append the nodes `depth` levels down (or earlier leaves) to `frontier`; return each row's index into it."""
        trees = self._trees
        left = self._trees.left.item(node)
        if left == node or not depth:
            frontier.append(node)
            return np.uint8(len(frontier) - 1)
        left_idx = self._place_among(frontier, left, depth - 1)
        right_idx = self._place_among(frontier, left + 1, depth - 1)
        goes_right = self._columns[trees.component.item(node)] > trees.threshold[node]
        return goes_right.view(np.uint8) * (right_idx - left_idx) + left_idx


@dataclass(frozen=True, eq=False)
class TreeModel(ArrayModel):
    kind: str
    trees: Trees

    def __post_init__(self) -> None:
        if self.kind not in (FOREST, BOOSTED):
            raise ValueError(
                f"{self.kind!r} is not a model made of trees; expected {FOREST} or {BOOSTED}"
            )

    @property
    def divisor(self) -> int:
        """The divisor for the summed leaf values: the number of trees for a forest, 1 for boosted trees."""
        return len(self.trees.roots) if self.kind == FOREST else 1

    def probability(self, vectors: np.ndarray) -> np.ndarray:
        raw_scores = self.trees.total(vectors) / self.divisor
        return raw_scores if self.kind == FOREST else sigmoid(raw_scores)

    def transform(self, df: DataFrame) -> DataFrame:
        return with_probability(
            df, apply_model(df.sparkSession, TreeModel.probability, self, "double")
        )

    @property
    def has_trees(self) -> bool:
        return True

    def node_table(self, spark: SparkSession) -> DataFrame:
        trees = self.trees
        node_ids = np.arange(len(trees.left))
        is_leaf = trees.is_leaf
        columns = {
            "node_id": node_ids,
            "model": pa.repeat(self.kind, len(node_ids)),
            "tree_id": trees.tree_numbers(),
            "left_id": pa.array(trees.left, mask=is_leaf),
            "right_id": pa.array(trees.left + 1, mask=is_leaf),
            "component": pa.array(trees.component + 1, pa.int32(), mask=is_leaf),
            "threshold": pa.array(trees.threshold, mask=is_leaf),
            "cover": trees.cover,
            "impurity": trees.impurity,
            "leaf_value": pa.array(trees.value, mask=~is_leaf),
        }
        return spark.createDataFrame(pa.table(columns))


def load_tree_models(nodes: DataFrame) -> dict[str, TreeModel]:
    """Load the models in a node table, keyed by name. Enforces a size limit because scoring broadcasts them."""
    table = nodes.limit(MAX_STORED_NODES + 1).toArrow()
    if len(table) > MAX_STORED_NODES:
        raise ValueError(
            f"models of more than {MAX_STORED_NODES} nodes cannot be broadcast"
        )
    by_model: dict[str, dict] = defaultdict(lambda: defaultdict(dict))
    for node in table.sort_by(
        [(key, "ascending") for key in ("model", "tree_id", "node_id")]
    ).to_pylist():
        by_model[node["model"]][node["tree_id"]][node["node_id"]] = node
    return {
        name: TreeModel(name, Trees.join([*map(_build_tree, trees.values())]))
        for name, trees in by_model.items()
    }


def score_with_all(df: DataFrame, models: Mapping[str, ArrayModel]) -> DataFrame:
    """Score `df` with all models in a single scan, returning `prob` and `pred` per input row and `model`."""
    probabilities = apply_model(
        df.sparkSession, _probabilities, list(models.values()), "array<double>"
    )
    model_probs = F.explode(
        F.map_from_arrays(F.lit(list(models)), probabilities)
    ).alias("model", "prob")
    return df.select("*", model_probs).withColumn("pred", predicted_label())


def _probabilities(models: Sequence[ArrayModel], vectors: np.ndarray) -> np.ndarray:
    return np.column_stack([model.probability(vectors) for model in models])


def _build_tree(nodes: dict[int, dict]) -> Trees:
    """Build one tree from its stored nodes in breadth-first order.

    A node with neither a complete split nor a leaf value becomes a leaf with the tree's cover-weighted mean value.
    """
    child_ids = {
        node[side] for node in nodes.values() for side in ("left_id", "right_id")
    }
    root = max(
        (node for node_id, node in nodes.items() if node_id not in child_ids),
        key=lambda node: node["cover"],
    )
    leaves = [node for node in nodes.values() if node["leaf_value"] is not None]
    mean_value = sum(n["leaf_value"] * n["cover"] for n in leaves) / (
        sum(n["cover"] for n in leaves) or 1
    )

    unvisited, queue, records = dict(nodes), [root], []
    for index, node in enumerate(queue):
        children = [unvisited.pop(node[side], None) for side in ("left_id", "right_id")]
        if None not in (*children, node["component"], node["threshold"]):
            records.append((len(queue), node["component"] - 1, node["threshold"], 0.0))
            queue += children
        elif node["leaf_value"] is not None:
            records.append((index, 0, np.inf, node["leaf_value"]))
        else:
            warnings.warn(
                f"incomplete nodes of {node['model']} predict their tree's average",
                stacklevel=1,
            )
            records.append((index, 0, np.inf, mean_value))
    node_stats = (
        np.array([node[name] for node in queue], dtype=float)
        for name in ("cover", "impurity")
    )
    return Trees(np.array([0]), *map(np.array, zip(*records, strict=True)), *node_stats)
