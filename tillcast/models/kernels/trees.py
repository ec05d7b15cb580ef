"""Boosting settings and the NumPy kernels that tasks run on binned rows during a boosting pass."""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Literal, NamedTuple

import numpy as np

MAX_ROUNDS = 500

# A leaf's value, or a split: (feature, threshold, left, right).
Node = float | tuple

# Cache mapping each (feature, cut) seen so far to a bitmask of the rows that go right.
SplitMasks = dict[tuple[int, int], np.ndarray]

# Bin indices are below this value, so a node with this cut sends every row left.
NO_SPLIT = 255

# Trees share one histogram pass as long as their nodes have at most this many combinations. Five levels have 4,590.
_MAX_COMBINATIONS = 8192

# Small tables are combined as long as the result fits in the CPU cache and has a few rows per cell.
_MOST_CELLS, _ROWS_PER_CELL = 65_535, 4


@dataclass(frozen=True)
class BoostingSettings:
    """Hyperparameters for squared-loss gradient boosting. ``metric`` is used only for early stopping."""

    metric: Literal["mae", "rmse"]
    rate: float = 0.05
    leaves: int = 31
    max_rounds: int = MAX_ROUNDS
    patience: int = 50
    row_share: float = 1.0
    rounds_per_draw: int = 5
    feature_share: float = 1.0
    min_leaf_rows: int = 20
    max_bins: int = NO_SPLIT
    seed: int = 42

    @property
    def depth(self) -> int:
        """Maximum tree depth. Trees grow level-wise, so a setting of 31 leaves allows up to 32."""
        return math.ceil(math.log2(self.leaves))

    @property
    def draws_rows(self) -> bool:
        return self.row_share < 1

    def drawn_features(self, tree_no: int, num_features: int) -> np.ndarray:
        """Sample the indices of the features that a tree may split on."""
        permutation = np.random.default_rng([self.seed, 0, tree_no]).permutation(
            num_features
        )
        return np.sort(permutation[: max(1, round(self.feature_share * num_features))])

    def drawn_rows(self, tree_no: int, sampling_keys: np.ndarray) -> np.ndarray:
        """Return a tree's row sampling mask, based on a hash of each row's sampling key, the seed and the round."""
        factor = np.random.default_rng(
            [self.seed, 1, tree_no // self.rounds_per_draw]
        ).integers(2**63, dtype=np.uint64)
        return (sampling_keys * (2 * factor + 1)) >> 32 < self.row_share * 2**32


class Tree(NamedTuple):
    """A growing tree in level order. Node i has children 2i + 1 and 2i + 2; bins above its cut go right."""

    features: np.ndarray = np.zeros(0, np.int16)
    cuts: np.ndarray = np.zeros(0, np.uint8)
    values: np.ndarray = np.zeros(1)

    def leaves_of(
        self, bins: np.ndarray, mask_cache: SplitMasks | None = None
    ) -> np.ndarray:
        """Return each row's leaf index in the deepest level. ``bins`` has shape (features, rows).

        A node's rows are stored as a bitmask, so splits process eight rows per byte. Successive trees repeat most of
        their splits, so trees evaluated on the same rows should share a ``mask_cache``.
        """
        mask_cache, splits = {} if mask_cache is None else mask_cache, list(
            zip(self.features.tolist(), self.cuts.tolist())
        )
        for feature, cut in set(splits).difference(mask_cache):
            mask_cache[feature, cut] = np.packbits(bins[feature] > cut)
        node_masks = [np.full(math.ceil(bins.shape[1] / 8), 255, np.uint8)]
        leaf_indices = np.zeros(bins.shape[1], np.min_scalar_type(len(self.values)))
        while len(node_masks) < len(self.values):
            right_masks = [
                mask & mask_cache[split]
                for mask, split in zip(node_masks, splits[len(node_masks) - 1 :])
            ]
            leaf_indices += leaf_indices
            leaf_indices += np.unpackbits(
                reduce(np.bitwise_or, right_masks), count=len(leaf_indices)
            )
            node_masks = [
                child
                for mask, right in zip(node_masks, right_masks)
                for child in (mask ^ right, right)
            ]
        return leaf_indices

    def with_level(
        self, features: np.ndarray, cuts: np.ndarray, values: np.ndarray
    ) -> "Tree":
        return Tree(
            np.append(self.features, np.int16(features)),
            np.append(self.cuts, np.uint8(cuts)),
            values,
        )

    def nested(
        self, thresholds: Sequence[np.ndarray], offset: float, node: int = 0
    ) -> Node:
        """Convert to nested nodes that split on feature values instead of bins, adding ``offset`` to every leaf."""
        if node >= len(self.cuts):
            return self.values[node - len(self.cuts)] + offset
        feature = self.features[node]
        cut = self.cuts[node]
        left = self.nested(thresholds, offset, 2 * node + 1)
        if cut == NO_SPLIT:
            return left
        return (
            feature,
            thresholds[feature][cut],
            left,
            self.nested(thresholds, offset, 2 * node + 2),
        )


def sum_leaf_values(
    trees: Sequence[Tree], bins: np.ndarray, mask_cache: SplitMasks
) -> np.ndarray:
    """Sum each row's leaf values. Each small batch of trees shares one lookup in a table of precomputed sums."""
    total = np.zeros(bins.shape[1])
    sizes = [len(tree.values) for tree in trees]
    for batch in _slices_by_product(sizes, _max_cells(len(total))):
        values = reduce(np.add.outer, [tree.values for tree in trees[batch]])
        total += np.take(
            values,
            _flat_cell_indices(
                [tree.leaves_of(bins, mask_cache) for tree in trees[batch]],
                sizes[batch],
            ),
        )
    return total


def build_level_histograms(
    node_assignments: Sequence[tuple[np.ndarray, int]],
    bins: np.ndarray,
    residuals: np.ndarray,
    num_bins: np.ndarray,
) -> Iterator[np.ndarray]:
    """Yield each tree's histogram of row counts and residual sums by deepest-level node and feature bin.

    ``node_assignments`` holds, per tree, each row's node index and the node count. Rows excluded from a tree have the
    node count as their index. Rows are aggregated once by node combination, and each tree then sums the combinations
    that contain its nodes. Features with few bins likewise share a pass.
    """
    counts = [count + 1 for _, count in node_assignments]
    cells = np.empty(len(residuals), np.intp)
    shape = counts[next(_slices_by_product(counts, _MAX_COMBINATIONS))]
    cells[:] = _flat_cell_indices(
        [nodes for nodes, _ in node_assignments[: len(shape)]], shape
    )
    is_occupied = np.bincount(cells) > 0
    occupied = np.flatnonzero(is_occupied)
    dense_ids = (
        (is_occupied.cumsum() - 1).astype(np.min_scalar_type(len(occupied))).take(cells)
    )
    node_masks = [
        nodes == np.arange(count - 1)[:, None]
        for nodes, count in zip(np.unravel_index(occupied, shape), shape)
    ]
    membership = np.concatenate(node_masks, dtype=float)
    histograms = [None] * len(bins)
    by_size = np.argsort(num_bins).tolist()
    # Complex weights accumulate the row count (real) and the residual sum (imaginary) in one operation.
    weights = np.ones(len(residuals), complex)
    weights.imag = residuals
    for batch in _slices_by_product(
        num_bins[by_size].tolist(), _max_cells(len(residuals)) // len(occupied)
    ):
        features, dims = by_size[batch], [
            len(occupied),
            *num_bins[by_size[batch]].tolist(),
        ]
        cells[:], totals = _flat_cell_indices(
            [dense_ids, *[bins[i] for i in features]], dims
        ), np.zeros(dims, complex)
        np.add.at(totals.reshape(-1), cells, weights)
        for feature in features:
            totals = totals.reshape(len(occupied), num_bins[feature], -1)
            by_bin = totals.sum(axis=2) if totals.shape[2] > 1 else totals[..., 0]
            histograms[feature] = membership @ by_bin.view(float)
            if feature != features[-1]:
                totals = totals.sum(axis=1)
    by_node = (
        np.concatenate(histograms, axis=1)
        .reshape(len(membership), -1, 2)
        .transpose(2, 0, 1)
    )
    yield from np.split(
        by_node, np.cumsum([len(mask) for mask in node_masks[:-1]], dtype=int), axis=1
    )
    if remaining := node_assignments[len(shape) :]:
        yield from build_level_histograms(remaining, bins, residuals, num_bins)


def _max_cells(num_rows: int) -> int:
    return min(_MOST_CELLS, num_rows // _ROWS_PER_CELL)


def _slices_by_product(sizes: Sequence[int], max_product: int) -> Iterator[slice]:
    """Yield consecutive slices of ``sizes`` that have a product of at most ``max_product`` or a single element."""
    start = 0
    for stop in range(1, len(sizes) + 1):
        if stop == len(sizes) or math.prod(sizes[start : stop + 1]) > max_product:
            yield slice(start, stop)
            start = stop


def _flat_cell_indices(
    axis_indices: Sequence[np.ndarray], shape: Sequence[int]
) -> np.ndarray:
    """Convert per-axis indices to flat indices into an array of ``shape``, using the narrowest dtype."""
    cells = axis_indices[0].astype(np.min_scalar_type(math.prod(shape)))
    for indices, size in zip(axis_indices[1:], shape[1:], strict=True):
        cells *= size
        cells += indices
    return cells


def find_best_splits(
    histograms: np.ndarray,
    features: np.ndarray,
    num_bins: np.ndarray,
    min_leaf_rows: int,
) -> np.ndarray:
    """Return four rows: each node's best feature, best cut, and left and right mean residuals.

    ``histograms`` must be the fully aggregated output of ``build_level_histograms``.
    """
    offsets = np.cumsum(num_bins) - num_bins
    cumulative = histograms.reshape(2, -1, num_bins.sum()).cumsum(axis=2)
    bin_features = np.repeat(np.arange(len(num_bins)), num_bins)
    total = cumulative[..., num_bins[0] - 1, None]
    (n_left, left_sum), (n_right, right_sum) = (
        cumulative - bin_features * total,
        (bin_features + 1) * total - cumulative,
    )
    # The reduction in squared error, multiplied by the node's row count.
    gains = np.square(left_sum * n_right - right_sum * n_left) / np.maximum(
        n_left * n_right, 1
    )
    gains[np.minimum(n_left, n_right) < min_leaf_rows] = 0
    is_split = gains.max(axis=1) > 1e-9
    best = np.where(is_split, gains.argmax(axis=1), num_bins[0] - 1)
    index = (np.arange(len(best)), best)
    cuts = np.where(is_split, best - offsets[bin_features[best]], NO_SPLIT)
    means = left_sum[index] / np.maximum(n_left[index], 1), right_sum[
        index
    ] / np.maximum(n_right[index], 1)
    return np.stack([features[bin_features[best]], cuts, *means])


def find_early_stopping_rounds(
    errors: Iterable[float], patience: int
) -> tuple[int, int]:
    """Return the best round and the stopping round, both 1-based. ``errors`` is not consumed past the stop."""
    best_round = 0
    stop_round = 0
    best_error = math.inf
    for stop_round, error in enumerate(errors, 1):
        if error < best_error:
            best_round, best_error = stop_round, error
        if stop_round - best_round >= patience:
            break
    return best_round, stop_round


def serialize_tree(tree_no: int, root: Node, features: Sequence[str]) -> dict:
    """Serialize a tree as a ``saved_trees`` row. A single-leaf tree gets a dummy split with identical children."""
    splits, leaves = [], []

    def add_node(node: Node) -> int:
        if not isinstance(node, tuple):
            leaves.append(float(node))
            return -len(leaves)
        column, threshold, left, right = node
        split_index = len(splits)
        splits.append([features[column], float(threshold)])
        splits[split_index] += [add_node(left), add_node(right)]
        return split_index

    add_node(root if isinstance(root, tuple) else (0, 0.0, root, root))
    columns = zip(
        ("split_feature", "threshold", "left_child", "right_child"),
        zip(*splits, strict=True),
        strict=True,
    )
    return {
        "tree_no": tree_no,
        **{name: list(values) for name, values in columns},
        "leaf_value": leaves,
    }
