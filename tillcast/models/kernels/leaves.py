"""Bitmask-based lookup of the leaf that each row reaches in each tree (after Lucchese et al., 2015).

Each leaf covers a range of values for every feature. For each feature and each interval between its thresholds, a mask
marks the leaves whose range contains that interval. ANDing a row's masks leaves one bit per tree, regardless of depth.
"""

from collections.abc import Sequence

import numpy as np

_WORD_BITS = 32

# Mask memory grows as thresholds times words, so each lookup table is limited to this many words.
_WORDS_PER_TABLE = 128

# Rows are processed in chunks of this size to bound the memory used by their leaf values.
_ROWS_PER_CHUNK = 1024


class LeafIndex:
    """Leaf lookup index over trees in the ``saved_trees`` schema, for scoring rows with the given ``features``."""

    def __init__(self, trees: Sequence[dict], features: Sequence[str]):
        word_counts = [-(-len(tree["leaf_value"]) // _WORD_BITS) for tree in trees]
        self._ends = np.cumsum(word_counts, dtype=int)
        # Unused bits keep an empty range. Each word has an extra value of 0, used when none of its bits is set.
        lower_bounds = np.full((sum(word_counts), _WORD_BITS, len(features)), np.inf)
        upper_bounds = lower_bounds.copy()
        self._values = np.zeros((sum(word_counts), _WORD_BITS + 1))
        for tree, first_word in zip(trees, self._ends - word_counts, strict=True):
            for leaf, low, high in _iter_leaf_bounds(tree, features):
                slot = first_word + leaf // _WORD_BITS, leaf % _WORD_BITS
                lower_bounds[slot], upper_bounds[slot], self._values[slot] = (
                    low,
                    high,
                    tree["leaf_value"][leaf],
                )
        word_slices = [
            slice(start, start + _WORDS_PER_TABLE)
            for start in range(0, sum(word_counts), _WORDS_PER_TABLE)
        ]
        self._tables = [
            (
                words,
                column,
                *_interval_masks(
                    lower_bounds[words, :, column], upper_bounds[words, :, column]
                ),
            )
            for words in word_slices
            for column in range(len(features))
        ]

    def running_sums(self, rows: np.ndarray) -> np.ndarray:
        """Return cumulative predictions, where column k is each row's prediction from the first k + 1 trees."""
        return self._word_values(rows).cumsum(axis=1)[:, self._ends - 1]

    def predict(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's prediction from the full ensemble."""
        return np.concatenate(
            [self._word_values(chunk).sum(axis=1) for chunk in _split_into_chunks(rows)]
        )

    def error_sums(
        self, rows: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the sums of absolute and squared errors after each tree."""
        absolute_sums, squared_sums = np.zeros((2, len(self._ends)))
        for row_chunk, label_chunk in zip(
            _split_into_chunks(rows), _split_into_chunks(labels), strict=True
        ):
            errors = self.running_sums(row_chunk) - label_chunk[:, None]
            absolute_sums += np.abs(errors).sum(axis=0)
            squared_sums += np.square(errors).sum(axis=0)
        return absolute_sums, squared_sums

    def _word_values(self, rows: np.ndarray) -> np.ndarray:
        # A missing value never satisfies value <= threshold, so it always goes right.
        rows = np.nan_to_num(rows, nan=np.finfo(float).max)
        leaf_masks = np.full(
            (len(rows), len(self._values)), np.iinfo(np.uint32).max, np.uint32
        )
        for words, column, bounds, masks in self._tables:
            leaf_masks[:, words] &= masks[np.searchsorted(bounds, rows[:, column])]
        bit_indices = np.bitwise_count(leaf_masks - np.uint32(1))
        return self._values.take(
            bit_indices + np.arange(len(self._values)) * (_WORD_BITS + 1)
        )


def _split_into_chunks(rows: np.ndarray) -> list[np.ndarray]:
    return np.split(rows, range(_ROWS_PER_CHUNK, len(rows), _ROWS_PER_CHUNK))


def _iter_leaf_bounds(tree: dict, features: Sequence[str]):
    """Yield each leaf with the exclusive lower and inclusive upper bounds of the values that reach it."""
    stack = [(0, np.full(len(features), -np.inf), np.full(len(features), np.inf))]
    while stack:
        node, low, high = stack.pop()
        if node < 0:
            yield -node - 1, low, high
            continue
        column = features.index(tree["split_feature"][node])
        threshold = tree["threshold"][node]
        left_high, right_low = high.copy(), low.copy()
        left_high[column], right_low[column] = min(high[column], threshold), max(
            low[column], threshold
        )
        stack += [
            (tree["left_child"][node], low, left_high),
            (tree["right_child"][node], right_low, high),
        ]


def _interval_masks(
    lower_bounds: np.ndarray, upper_bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the upper bounds of one feature's intervals, and a leaf mask for each interval and word."""
    bounds = np.unique(
        np.concatenate([lower_bounds.ravel(), upper_bounds.ravel(), [np.inf]])
    )
    in_range = (lower_bounds.ravel() < bounds[:, None]) & (
        bounds[:, None] <= upper_bounds.ravel()
    )
    return bounds, np.packbits(in_range, axis=1, bitorder="little").view("<u4")
