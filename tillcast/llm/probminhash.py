"""Weighted word shingles, ProbMinHash signatures (Ertl, 2020) and exact probability Jaccard similarity.

A shingle's weight is its occurrence count. The similarity (Moulton and Jiang, 2018) is the probability that two texts'
signatures match in a given register. If no shingle repeats, it equals the standard Jaccard similarity.
"""

from collections.abc import Sequence
from itertools import count, pairwise
from typing import NamedTuple

import numpy as np

from tillcast.llm.batches import (
    lengths_to_offsets,
    ragged_range,
    offsets_to_row_indices,
    splitmix64,
    iter_string_slices,
)
from tillcast.llm.words import Words

_STEP = np.uint64(0xD1342543DE82EF95)
_HALF = np.uint64(32)
_MAX_BURST_SIZE = 256


class Shingles(NamedTuple):
    """Sorted hashes and occurrence counts of each text's distinct shingles, with texts delimited by ``offsets``."""

    hashes: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray


def shingle(texts: Sequence[str], folding_table: np.ndarray, width: int) -> Shingles:
    """Extract all shingles of ``width`` words. A shorter text, even an empty one, yields a single shingle."""
    parts = [
        _shingle_slice(Words(text_slice, folding_table), width)
        for text_slice in iter_string_slices(texts)
    ]
    hashes, weights, sizes = map(np.concatenate, zip(*parts))
    return Shingles(hashes, weights, lengths_to_offsets(sizes))


def compute_signatures(shingles: Shingles, num_registers: int) -> np.ndarray:
    """Return one signature per text, in which each register holds the hash of the first shingle to arrive.

    Each shingle is a Poisson process seeded by its hash, with its weight as the rate. Each arrival is assigned to a
    random register. A shingle is pruned once its arrival time passes its text's largest register time, since it can no
    longer update any register. A long text thus costs about one arrival per shingle, not one per shingle and register.
    """
    hashes = shingles.hashes
    weights = shingles.weights
    text_ids = offsets_to_row_indices(shingles.offsets)
    min_times = np.full((len(shingles.offsets) - 1, num_registers), np.inf)
    signatures = np.zeros(min_times.shape, np.uint64)
    elapsed = np.zeros(len(hashes))
    num_arrivals = 0
    for burst_size in (
        min(1 << iteration // 2, _MAX_BURST_SIZE) for iteration in count()
    ):
        bits = splitmix64(
            hashes
            + _STEP
            * np.arange(num_arrivals, num_arrivals + burst_size, dtype=np.uint64)[
                :, None
            ]
        )
        unit_times = elapsed + np.cumsum(
            -np.log(((bits >> np.uint64(11)).view(np.int64) + 1) * 2.0**-53), axis=0
        )
        register_ids = (
            (bits << _HALF >> _HALF) * np.uint64(num_registers) >> _HALF
        ).view(np.int64)
        slots = (text_ids * num_registers + register_ids).ravel()
        times = (unit_times / weights).ravel()
        np.minimum.at(min_times.ravel(), slots, times)
        min_indices = np.flatnonzero(times == min_times.ravel()[slots])
        signatures.ravel()[slots[min_indices]] = hashes[min_indices % len(hashes)]

        active = np.flatnonzero(
            unit_times[-1] / weights < min_times.max(axis=1)[text_ids]
        )
        if not len(active):
            return signatures
        hashes = hashes[active]
        weights = weights[active]
        text_ids = text_ids[active]
        elapsed = unit_times[-1, active]
        num_arrivals += burst_size


def band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Return one signed 64-bit LSH key per text and band, seeded by band index to avoid collisions across bands."""
    keys = np.arange(num_bands, dtype=np.uint64)
    for registers in signatures.reshape(len(signatures), -1, num_bands).transpose(
        1, 0, 2
    ):
        keys = splitmix64(keys * _STEP + registers)
    return keys.view(np.int64)


class ExactSimilarity:
    """Computes the probability Jaccard similarity between a query text and other texts in the same batch."""

    def __init__(self, shingles: Shingles):
        unique_hashes, self.ids = np.unique(shingles.hashes, return_inverse=True)
        self.offsets = shingles.offsets
        self.sizes = np.diff(shingles.offsets)
        self.shares = shingles.weights / np.repeat(
            np.add.reduceat(shingles.weights, self.offsets[:-1]), self.sizes
        )
        self.focused = slice(0)
        self.own_shares = np.zeros(len(unique_hashes))

    def focus(self, text_index: int) -> None:
        """Set the query text for subsequent comparisons."""
        self.own_shares[self.ids[self.focused]] = 0
        self.focused = slice(*self.offsets[text_index : text_index + 2])
        self.own_shares[self.ids[self.focused]] = self.shares[self.focused]

    def upper_bounds(self, candidates: np.ndarray) -> np.ndarray:
        """Return similarity upper bounds by treating all shared shingles as one. Exact if no shingle repeats."""
        entries = ragged_range(self.offsets[candidates], self.sizes[candidates])
        starts = lengths_to_offsets(self.sizes[candidates])[:-1]
        query = self.own_shares[self.ids[entries]]
        query_mass = np.add.reduceat(query, starts)
        candidate_mass = np.add.reduceat(self.shares[entries] * (query > 0), starts)
        product = query_mass * candidate_mass
        return np.divide(
            product,
            query_mass + candidate_mass - product,
            out=np.zeros(len(candidates)),
            where=product > 0,
        )

    def to(self, candidate: int) -> float:
        """Return the exact similarity between the query text and ``candidate``.

        This is the sum over shared shingles i of ``1 / sum_j max(x_j / x_i, y_j / y_i)``, computed by sorting on
        ``x / y``.
        """
        entries = slice(*self.offsets[candidate : candidate + 2])
        x = self.own_shares[self.ids[entries]]
        y = self.shares[entries]
        order = np.argsort(x / y)
        x, y = x[order], y[order]
        x_suffix_sum = 1 - np.cumsum(x) + x
        y_prefix_sum = np.cumsum(y) - y
        is_shared = x > 0
        return float(
            np.sum(
                1
                / (
                    x_suffix_sum[is_shared] / x[is_shared]
                    + y_prefix_sum[is_shared] / y[is_shared]
                )
            )
        )


def _shingle_slice(
    words: Words, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    lengths = words.ends - words.starts
    char_positions = ragged_range(np.zeros_like(lengths), lengths).view(np.uint64)
    char_hashes = splitmix64(char_positions << _HALF | words.folded[words.inside])
    word_hashes = np.append(
        np.add.reduceat(char_hashes, lengths_to_offsets(lengths)[:-1]),
        np.zeros(width, np.uint64),
    )

    counts = np.maximum(np.diff(words.word_offsets) - width + 1, 1)
    starts = ragged_range(words.word_offsets[:-1], counts)
    stops = np.repeat(words.word_offsets[1:], counts)
    hashes = np.zeros(len(starts), np.uint64)
    offsets = lengths_to_offsets(counts)
    for i in range(width):
        hashes = hashes * _STEP + word_hashes[starts + i] * (starts + i < stops)

    for start, stop in pairwise(offsets.tolist()):
        hashes[start:stop].sort()
    is_first = np.append(True, hashes[1:] != hashes[:-1])
    is_first[offsets[:-1]] = True
    run_starts = np.flatnonzero(is_first)
    return (
        hashes[run_starts],
        np.diff(run_starts, append=len(hashes)),
        np.diff(np.searchsorted(run_starts, offsets)),
    )
