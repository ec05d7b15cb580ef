"""Vectorized word tokenization and character n-gram hashing for batches of texts."""

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import regex

from tillcast.llm.batches import code_points

WORD_SEPARATOR = 0
_MAX_MAPPED_CODE_POINT = 0x3FFFF
_MULTIPLIER = np.uint32(0x9E3779B1)


def character_mask(character_class: str) -> np.ndarray:
    """Return a boolean mask of the code points in a character class such as ``\\p{L}``.

    Only the first four Unicode planes are scanned, since the others contain no letters.
    """
    characters = (
        np.arange(_MAX_MAPPED_CODE_POINT + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )
    mask = np.zeros(sys.maxunicode + 1, bool)
    for match in regex.finditer(f"{character_class}+", characters):
        mask[match.start() : match.end()] = True
    return mask


def folding_table(word_mask: np.ndarray) -> np.ndarray:
    """Map code points in ``word_mask`` to their lowercase code point plus one, and all others to ``WORD_SEPARATOR``."""
    table = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    uppercase = np.flatnonzero(character_mask(r"[\p{Lu}\p{Lt}]"))
    table[uppercase] = [ord(chr(code_point).lower()[0]) for code_point in uppercase]
    return np.where(word_mask, table + 1, WORD_SEPARATOR).astype(np.uint32)


class Words:
    """Concatenated texts, each padded with a separator on both sides, and the offsets of their words."""

    def __init__(self, texts: Sequence[str], folding: np.ndarray):
        self.points, self.text_offsets = code_points(texts, " ")
        self.folded = folding.take(self.points)
        self.inside = self.folded != WORD_SEPARATOR
        boundaries = np.flatnonzero(self.inside[1:] != self.inside[:-1]) + 1
        self.starts = boundaries[::2]
        self.ends = boundaries[1::2]
        self.word_offsets = np.searchsorted(self.starts, self.text_offsets)

    def ngrams(self, orders: range, bucket_bits: int) -> Iterator[np.ndarray]:
        """For each order, yield the hash bucket of the n-gram ending at each position.

        An n-gram may include the separators around its word but never spans two words. Bucket 0 means no n-gram.
        """
        hashes = self.folded * _MULTIPLIER
        is_valid = self.inside
        for order in range(1, orders.stop):
            if order > 1:
                hashes = (
                    np.roll(hashes ^ (hashes >> np.uint32(15)), 1)
                    + self.folded
                    + np.uint32(order)
                ) * _MULTIPLIER
            if order == 2:
                is_valid = self.inside | np.roll(self.inside, 1)
            elif order > 2:
                is_valid = np.roll(self.inside, order - 2) & is_valid
            if order in orders:
                yield np.maximum(hashes >> np.uint32(32 - bucket_bits), 1) * is_valid
