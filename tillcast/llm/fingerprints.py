"""Fingerprint texts and their substrings using polynomial prefix hashes (Karp and Rabin, 1987).

A single pass computes prefix sums of ``code point * base ** position`` modulo three primes. Hashing any span then takes
a subtraction and a multiplication, and the longest common extension of two positions takes a binary search.

At 96 bits, accidental collisions are unlikely among trillions of texts, but the hash is not safe against crafted input.
All functions treat null text as empty, use 0-based code point positions, and map rows one-to-one without a shuffle.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, lit

from tillcast.llm.batches import (
    as_strings,
    as_structs,
    limit_arrow_batch_size,
    byte_sizes,
    code_points,
    slice_bounds,
    make_text_udf,
)
from tillcast.llm.frames import with_fields

# The three largest primes below 2 ** 32, each with an arbitrary base.
MODULI = (4_294_967_291, 4_294_967_279, 4_294_967_231)
BASES = (2_654_435_761, 2_246_822_519, 3_266_489_917)

# The sum of this many products of a 21-bit code point and a 32-bit power fits in 64 bits.
_BLOCK_SIZE = 2048


class PrefixArray:
    """Prefix hashes of a sequence for one modulus, stored per block and within blocks to save modular reductions."""

    def __init__(self, blocks: np.ndarray, base: int, modulus: int):
        self.modulus = np.uint64(modulus)
        inverse = pow(base, -1, modulus)
        self.block_powers = _powers(
            pow(base, _BLOCK_SIZE, modulus), len(blocks), modulus
        )
        self.block_inverses = _powers(
            pow(inverse, _BLOCK_SIZE, modulus), len(blocks), modulus
        )
        self.inverses = _powers(inverse, _BLOCK_SIZE, modulus)
        self.within = np.zeros((len(blocks), _BLOCK_SIZE + 1), np.uint64)
        np.cumsum(
            blocks * _powers(base, _BLOCK_SIZE, modulus), axis=1, out=self.within[:, 1:]
        )
        block_totals = self._times(self.within[:, -1], self.block_powers)
        self.before = np.cumsum(block_totals) - block_totals

    def span(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Return the hash of each span, normalized to start at position 0."""
        block, offset = np.divmod(starts, _BLOCK_SIZE)
        shift = self._times(self.block_inverses[block], self.inverses[offset])
        return self._times(
            self._prefix(stops) + self.modulus - self._prefix(starts), shift
        )

    def _prefix(self, stops: np.ndarray) -> np.ndarray:
        block, offset = np.divmod(stops, _BLOCK_SIZE)
        return (
            self.before[block]
            + self._times(self.within[block, offset], self.block_powers[block])
        ) % self.modulus

    def _times(self, values: np.ndarray, residues: np.ndarray) -> np.ndarray:
        return values % self.modulus * residues % self.modulus


class PrefixHashes:
    """Prefix hashes of concatenated texts. Position arguments are arrays of offsets into the concatenation."""

    def __init__(self, texts: Sequence[str]):
        points, offsets = code_points(texts)
        self.starts = offsets[:-1]
        self.lengths = np.diff(offsets)
        blocks = np.zeros((len(points) // _BLOCK_SIZE + 1, _BLOCK_SIZE), np.uint64)
        # Add one so that trailing NUL characters affect the hash.
        blocks.ravel()[: len(points)] = points + 1
        self.arrays = [
            PrefixArray(blocks, base, modulus) for base, modulus in zip(BASES, MODULI)
        ]

    def hashes(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return np.column_stack(
            [array.span(starts, starts + lengths) for array in self.arrays]
        )

    def fingerprints(self) -> pa.Array:
        text_hashes = self.hashes(self.starts, self.lengths).astype(">u4")
        return pa.array([row.tobytes().hex() for row in text_hashes], pa.string())

    def equal(
        self, left: np.ndarray, right: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        return np.all(self.hashes(left, lengths) == self.hashes(right, lengths), axis=1)

    def extension(
        self,
        left: np.ndarray,
        right: np.ndarray,
        max_len: np.ndarray,
        backward: bool = False,
    ) -> np.ndarray:
        """Return the longest match length, up to ``max_len``, after two positions (before them if ``backward``)."""
        min_len = np.zeros_like(max_len)
        while np.any(min_len < max_len):
            mid = (min_len + max_len + 1) // 2
            shift = mid if backward else 0
            is_match = self.equal(left - shift, right - shift, mid)
            min_len = np.where(is_match, mid, min_len)
            max_len = np.where(is_match, max_len, mid - 1)
        return min_len


def fingerprint(text: Column | str) -> Column:
    """Return a deterministic 24-digit hexadecimal fingerprint of the full text."""
    return make_text_udf(lambda texts: PrefixHashes(texts).fingerprints(), "string")(
        text
    )


def common_extension(
    text: Column, start: Column, other: Column, other_start: Column
) -> Column:
    """Return the match length in code points from the given positions, or 0 if either is null or out of bounds."""

    def compute_extension(hashes: PrefixHashes, *positions: np.ndarray) -> pa.Array:
        return pa.array(hashes.extension(*_places(hashes, *positions)))

    return _apply_to_prefix_hashes(
        compute_extension, "bigint", [text, other], [start, other_start]
    )


def spans_equal(
    text: Column, start: Column, other: Column, other_start: Column, length: Column
) -> Column:
    """Check whether two spans of ``length`` code points match. False if a start or length is null or out of bounds."""

    def compare_spans(
        hashes: PrefixHashes,
        starts: np.ndarray,
        other_starts: np.ndarray,
        lengths: np.ndarray,
    ) -> pa.Array:
        left, right, max_lengths = _places(hashes, starts, other_starts, outside=-1)
        in_bounds = (lengths >= 0) & (lengths <= max_lengths)
        return pa.array(in_bounds & hashes.equal(left, right, lengths * in_bounds))

    return _apply_to_prefix_hashes(
        compare_spans, "boolean", [text, other], [start, other_start, length]
    )


def compare_versions(df: DataFrame, text: str, versions: Sequence[str]) -> DataFrame:
    """Fingerprint the ``text`` column and find where each column in ``versions`` differs from it.

    Adds or replaces ``fingerprint`` and, for each version, ``<version>_fingerprint``, ``<version>_prefix`` and
    ``<version>_suffix`` (the lengths in code points of the common prefix and the non-overlapping common suffix) and
    ``<version>_likeness`` (their sum divided by the longer text's length). Likeness is 1 only for identical texts,
    including two empty ones.
    """

    def compare(hashes: PrefixHashes) -> pa.StructArray:
        starts = hashes.starts.reshape(len(versions) + 1, -1)
        lengths = hashes.lengths.reshape(len(versions) + 1, -1)
        fingerprints = hashes.fingerprints()
        num_rows = starts.shape[1]
        stops = starts + lengths
        fields = {"fingerprint": fingerprints.slice(0, num_rows)}
        for index, name in enumerate(versions, 1):
            min_len = np.minimum(lengths[0], lengths[index])
            max_len = np.maximum(lengths[0], lengths[index])
            prefix = hashes.extension(starts[0], starts[index], min_len)
            suffix = hashes.extension(
                stops[0], stops[index], min_len - prefix, backward=True
            )
            fields |= {
                f"{name}_fingerprint": fingerprints.slice(index * num_rows, num_rows),
                f"{name}_prefix": prefix,
                f"{name}_suffix": suffix,
                f"{name}_likeness": np.divide(
                    prefix + suffix, max_len, out=np.ones(num_rows), where=max_len > 0
                ),
            }
        return as_structs(**fields)

    field_types = {
        "fingerprint": "string",
        "prefix": "bigint",
        "suffix": "bigint",
        "likeness": "double",
    }
    fields = [
        f"`{name}_{field}` {data_type}"
        for name in versions
        for field, data_type in field_types.items()
    ]
    return with_fields(
        df,
        _apply_to_prefix_hashes(
            compare, ", ".join(["fingerprint string", *fields]), [text, *versions]
        ),
    )


def _apply_to_prefix_hashes(
    func: Callable,
    result_type: str,
    text_cols: Sequence,
    numeric_cols: Sequence[Column] = (),
) -> Column:
    """Apply ``func`` to the prefix hashes of ``text_cols``, concatenated column by column, and to ``numeric_cols``."""
    num_text_cols = len(text_cols)

    def process_batch(*columns: pa.Array) -> pa.Array:
        results = []
        for start, stop in slice_bounds(
            sum(map(byte_sizes, columns[:num_text_cols])), 1 << 21
        ):
            hashes = PrefixHashes(
                [
                    text
                    for column in columns[:num_text_cols]
                    for text in as_strings(column[start:stop])
                ]
            )
            results.append(
                func(
                    hashes,
                    *[
                        column[start:stop].to_numpy()
                        for column in columns[num_text_cols:]
                    ],
                )
            )
        return pa.concat_arrays(results)

    limit_arrow_batch_size()
    bigint_cols = [coalesce(column.cast("bigint"), lit(-1)) for column in numeric_cols]
    return arrow_udf(process_batch, result_type)(*text_cols, *bigint_cols)


def _places(
    hashes: PrefixHashes, starts: np.ndarray, other_starts: np.ndarray, outside: int = 0
) -> tuple:
    """Convert positions in two text columns to offsets in the concatenation, plus the shorter remaining length."""
    positions = np.stack([starts, other_starts])
    lengths = hashes.lengths.reshape(2, -1)
    in_bounds = np.all((positions >= 0) & (positions <= lengths), axis=0)
    left, right = hashes.starts.reshape(2, -1) + positions * in_bounds
    return (
        left,
        right,
        np.where(in_bounds, np.min(lengths - positions * in_bounds, axis=0), outside),
    )


def _powers(base: int, count: int, modulus: int) -> np.ndarray:
    powers = np.ones(1, np.uint64)
    while len(powers) < count:
        powers = np.append(
            powers,
            powers * np.uint64(pow(base, len(powers), modulus)) % np.uint64(modulus),
        )
    return powers[:count]
