"""Executor-side array helpers for size-bounded text slices, ragged arrays and 64-bit hashing."""

from collections.abc import Callable, Sequence
from itertools import pairwise
from typing import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

SLICE_BYTES = 1 << 19

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 1 << 22

# Per-row overhead added to the text size. Limits the number of rows per slice when texts are very short.
_ROW_BYTES = 1024


def limit_arrow_batch_size() -> None:
    """Cap the Arrow batches sent to Python at a few megabytes, unless the session already sets a limit.

    Spark's default suits numeric rows. Each batch has several off-heap copies, and both the JVM and the Python worker
    retain that memory.
    """
    conf = SparkSession.active().conf
    if conf.get(BATCH_BYTES_SETTING, None) is None:
        conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


def make_text_udf(
    func: Callable[[list[str]], pa.Array],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[[Column | str], Column]:
    """Build an Arrow UDF that passes whole texts to ``func``, about ``slice_bytes`` at a time. Nulls become empty."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from map(func, iter_text_slices(texts, slice_bytes))

    limit_arrow_batch_size()
    return arrow_udf(process_batches, return_type)


def iter_text_slices(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[list[str]]:
    """Yield the texts in order, in slices of about ``slice_bytes`` bytes. Individual texts are never split."""
    for start, stop in slice_bounds(byte_sizes(texts), slice_bytes):
        yield as_strings(texts[start:stop])


def iter_string_slices(
    texts: Sequence[str], slice_size: int = SLICE_BYTES
) -> Iterator[Sequence[str]]:
    """Slice Python strings like ``iter_text_slices``, measuring their size in characters."""
    for start, stop in slice_bounds(
        np.array([len(text) for text in texts], np.int64), slice_size
    ):
        yield texts[start:stop]


def slice_bounds(
    sizes: np.ndarray, slice_bytes: int = SLICE_BYTES
) -> list[tuple[int, int]]:
    """Return consecutive row ranges of at most ``slice_bytes`` bytes plus one row each."""
    row_offsets = lengths_to_offsets(sizes + _ROW_BYTES)[:-1]
    slice_starts = np.flatnonzero(np.diff(row_offsets // slice_bytes, prepend=-1))
    return list(pairwise([*slice_starts.tolist(), len(sizes)]))


def byte_sizes(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)


def as_strings(texts: pa.Array) -> list[str]:
    """Convert an Arrow array to Python strings. Nulls become empty strings, and invalid UTF-8 becomes U+FFFD."""
    return [
        (data or b"").decode(errors="replace")
        for data in texts.cast(pa.large_binary()).to_pylist()
    ]


def code_points(
    texts: Sequence[str], separator: str = ""
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of the texts, each wrapped in ``separator``, and the text offsets."""
    joined = "".join([f"{separator}{text}{separator}" for text in texts])
    offsets = lengths_to_offsets([len(text) + 2 * len(separator) for text in texts])
    return np.frombuffer(joined.encode("utf-32-le"), np.uint32), offsets


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element in a flattened ragged array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ragged_range(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + length)``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a list column into its values and row offsets. Null lists are treated as empty."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return pc.list_flatten(lists).to_numpy(zero_copy_only=False), lengths_to_offsets(
        lengths
    )


def as_lists(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def as_structs(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply SplitMix64, a bijection on unsigned 64-bit integers in which every input bit affects every output bit."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def logistic(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
