"""Byte-pair encoding (BPE) merges using a segment tree.

Each piece of text starts as a doubly linked list with one token per byte. The leaf for a byte position packs the rank
of merging that token with the next into its high bits, and the position into its low bits. Each internal node stores
the minimum of its children, so the root is always the leftmost pair of lowest rank. A merge updates three leaves in
O(log n), whereas rescanning the piece would take O(n).
"""

from collections.abc import Sequence

import numpy as np

from tillcast.llm.batches import ragged_range

TOMBSTONE = -1

_POSITION_BITS = 32
_POSITION_MASK = (1 << _POSITION_BITS) - 1
_NO_RANK = (1 << 30) - 1
_NO_PAIR = _NO_RANK << _POSITION_BITS

# Pieces up to this length are merged in vectorized batches of at most _FOREST_LEAVES leaves.
_MAX_VECTORIZED_LENGTH = 256
_FOREST_LEAVES = 1 << 17


class PairRanks:
    """Lookup table from a token pair to the rank of its merged token. A token's rank is its id."""

    def __init__(self, tokens: Sequence[bytes]):
        ranks = {token: rank for rank, token in enumerate(tokens)}
        pairs = sorted(
            (ranks[token[:split]] << _POSITION_BITS | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        )
        self.keys, self.ranks = np.array(
            [*pairs, (_NO_PAIR, _NO_RANK)], np.int64
        ).T.copy()

    def of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left << _POSITION_BITS | right
        indices = np.searchsorted(self.keys, keys)
        return np.where(self.keys[indices] == keys, self.ranks[indices], _NO_RANK)


def merge_pieces(
    tokens: np.ndarray, offsets: np.ndarray, pairs: PairRanks
) -> np.ndarray:
    """Fully merge each piece between ``offsets``, storing each token at its first byte and ``TOMBSTONE`` elsewhere."""
    merged = tokens.astype(np.int64)
    starts = offsets[:-1]
    lengths = np.diff(offsets)
    for depth in range(1, _MAX_VECTORIZED_LENGTH.bit_length()):
        piece_indices = np.flatnonzero(
            (lengths > 1 << depth - 1) & (lengths <= 1 << depth)
        )
        for batch_start in range(0, len(piece_indices), _FOREST_LEAVES >> depth):
            batch = piece_indices[batch_start : batch_start + (_FOREST_LEAVES >> depth)]
            positions = ragged_range(starts[batch], lengths[batch])
            mask = np.arange(1 << depth) < lengths[batch, None]
            padded_tokens = np.full(mask.shape, TOMBSTONE)
            padded_tokens[mask] = merged[positions]
            merged[positions] = _merge_vectorized(padded_tokens, pairs)[mask]

    long_pieces = np.flatnonzero(lengths > _MAX_VECTORIZED_LENGTH)
    ranks = (
        dict(zip(pairs.keys.tolist(), pairs.ranks.tolist())) if len(long_pieces) else {}
    )
    for start, stop in zip(offsets[long_pieces], offsets[long_pieces + 1]):
        merged[start:stop] = _merge_sequential(merged[start:stop], pairs, ranks)
    return merged


def _build_tournament_trees(
    padded_tokens: np.ndarray, pairs: PairRanks
) -> tuple[np.ndarray, ...]:
    """Build the trees, tokens and previous/next pointers for rows whose width is a power of two.

    Each row occupies twice its width in all four flat arrays: its root is node 1 and position p is node ``width + p``.
    The token entries of internal nodes are ``TOMBSTONE`` and act as sentinels between rows.
    """
    num_rows, width = padded_tokens.shape
    tokens = np.append(
        np.hstack([np.full_like(padded_tokens, TOMBSTONE), padded_tokens]), TOMBSTONE
    )
    trees = np.full((num_rows, 2 * width), _NO_PAIR)
    trees[:, width:-1] = pairs.of(
        padded_tokens[:, :-1], padded_tokens[:, 1:]
    ) << _POSITION_BITS | np.arange(width, 2 * width - 1)
    while width := width // 2:
        children = trees[:, 2 * width : 4 * width]
        trees[:, width : 2 * width] = np.minimum(children[:, ::2], children[:, 1::2])
    return trees.ravel(), tokens, np.arange(len(tokens)) - 1, np.arange(len(tokens)) + 1


def _merge_vectorized(padded_tokens: np.ndarray, pairs: PairRanks) -> np.ndarray:
    """Merge all rows as a batch. Each step merges the lowest-rank pair of every row that still has one."""
    num_rows, width = padded_tokens.shape
    trees, tokens, prev_idx, next_idx = _build_tournament_trees(padded_tokens, pairs)
    row_offsets = np.arange(num_rows) * 2 * width
    while len(row_offsets := row_offsets[trees[row_offsets + 1] < _NO_PAIR]):
        roots = trees[row_offsets + 1]
        left = row_offsets + (roots & _POSITION_MASK)
        right, previous = next_idx[left], prev_idx[left]
        following = next_idx[right]
        tokens[left], tokens[right], next_idx[left], prev_idx[following] = (
            roots >> _POSITION_BITS,
            TOMBSTONE,
            following,
            left,
        )

        previous = np.where(tokens[previous] == TOMBSTONE, left, previous)
        leaves = np.stack([previous, left])
        trees[leaves] = (
            pairs.of(tokens[leaves], tokens[next_idx[leaves]]) << _POSITION_BITS
            | leaves - row_offsets
        )
        trees[right] = _NO_PAIR
        nodes = np.stack([previous, left, right]) - row_offsets
        for _ in range(width.bit_length() - 1):
            nodes >>= 1
            parents = row_offsets + nodes
            trees[parents] = np.minimum(
                trees[parents + nodes], trees[parents + nodes + 1]
            )
    return tokens[:-1].reshape(num_rows, -1)[:, width:]


def _merge_sequential(
    piece: np.ndarray, pairs: PairRanks, ranks: dict[int, int]
) -> np.ndarray:
    """Merge one long piece using scalar operations, avoiding the overhead of NumPy calls on three-element arrays."""
    width = 1 << (len(piece) - 1).bit_length()
    arrays = _build_tournament_trees(
        np.pad(piece, (0, width - len(piece)), constant_values=TOMBSTONE)[None], pairs
    )
    tree, tokens, prev_idx, next_idx = map(memoryview, arrays)

    def update_tree(node: int) -> None:
        min_key = (
            ranks.get(tokens[node] << _POSITION_BITS | tokens[next_idx[node]], _NO_RANK)
            << _POSITION_BITS
            | node
        )
        while node and tree[node] != min_key:
            tree[node], min_key, node = min_key, min(min_key, tree[node ^ 1]), node >> 1

    while tree[1] < _NO_PAIR:
        rank, left = divmod(tree[1], _POSITION_MASK + 1)
        right = next_idx[left]
        tokens[left], tokens[right], next_idx[left], prev_idx[next_idx[right]] = (
            rank,
            TOMBSTONE,
            next_idx[right],
            left,
        )
        for node in (prev_idx[left], left, right):
            if node >= width:
                update_tree(node)
    return arrays[1][width : width + len(piece)]
