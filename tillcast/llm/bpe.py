"""Byte-level byte-pair encoding (BPE) and decoding with a given rank table.

A pre-tokenization pattern splits each text into pieces, which are encoded independently. For each slice of a few
megabytes, a task encodes every distinct piece once (see ``merge_tree``) and gathers the ids. Texts are never shuffled.
"""

import base64
import hashlib
import os
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from tillcast.llm.batches import (
    as_lists,
    as_structs,
    byte_sizes,
    code_points,
    flatten_lists,
    lengths_to_offsets,
    ragged_range,
    iter_string_slices,
    make_text_udf,
)
from tillcast.llm.frames import with_fields
from tillcast.llm.merge_tree import TOMBSTONE, PairRanks, merge_pieces
from tillcast.llm.words import character_mask

DEFAULT_RANKS_FILE = "byte_bpe_50k.tiktoken"

# Pre-tokenization pattern for the default ranks: contractions, words, numbers, punctuation and whitespace.
DEFAULT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Larger slices deduplicate more pieces but use more memory.
_SLICE_BYTES = 1 << 23


class Vocabulary:
    """BPE tokens in rank order and their pre-tokenization pattern. The tokens must include all 256 single bytes."""

    def __init__(self, tokens: Sequence[bytes], pattern: str = DEFAULT_PATTERN):
        rank_by_byte = {
            token[0]: rank for rank, token in enumerate(tokens) if len(token) == 1
        }
        if len(rank_by_byte) < 256 or len(set(tokens)) < len(tokens):
            raise ValueError(
                "a byte-level vocabulary needs every single byte, and no token twice"
            )
        self.splitter = regex.compile(pattern)
        if self.splitter.groups:
            raise ValueError("the split pattern must not have capturing groups")
        self.tokens = pa.array(tokens, pa.binary())
        self.byte_ranks = np.array([rank_by_byte[byte] for byte in range(256)])
        self.pairs = PairRanks(tokens)
        self.too_new = _post_unicode_16_mask()

    @classmethod
    def from_file(
        cls, path: str | None = None, pattern: str = DEFAULT_PATTERN
    ) -> "Vocabulary":
        """Load a file with one base64 token and its rank per line. The default file is read from ``TOKENIZER_DIR``."""
        with open(
            path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS_FILE), "rb"
        ) as lines:
            token_by_rank = {
                int(rank): base64.b64decode(token)
                for token, rank in filter(None, map(bytes.split, lines))
            }
        if sorted(token_by_rank) != list(range(len(token_by_rank))):
            raise ValueError("ranks must run from 0 without gaps")
        return cls([token_by_rank[rank] for rank in range(len(token_by_rank))], pattern)

    def encode(self, texts: Sequence[str]) -> pa.ListArray:
        chunks, piece_counts = [], []
        for batch in iter_string_slices(texts):
            split = (
                self._split_masked
                if self.too_new.take(code_points(batch)[0]).any()
                else self.splitter.findall
            )
            batch_pieces = pa.array(
                [split(text) for text in batch], pa.list_(pa.binary())
            )
            chunks.append(batch_pieces.flatten())
            piece_counts.extend(batch_pieces.value_lengths().to_pylist())
        pieces = pa.concat_arrays(chunks).dictionary_encode()
        ids = self._encode_pieces(pieces.dictionary).take(pieces.indices)
        return as_lists(
            ids.values, ids.offsets.to_numpy()[lengths_to_offsets(piece_counts)]
        )

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        flat_ids, offsets = flatten_lists(ids)
        if not np.all((flat_ids >= 0) & (flat_ids < len(self.tokens))):
            raise ValueError(
                f"ids must be whole numbers from 0 to {len(self.tokens) - 1}"
            )
        return pc.binary_join(as_lists(self.tokens.take(flat_ids), offsets), b"")

    def _split_masked(self, text: str) -> list[str]:
        """Split ``text``, treating letters and digits added after Unicode 16 as symbols."""
        masked = "".join(
            "\N{REPLACEMENT CHARACTER}" if self.too_new[ord(char)] else char
            for char in text
        )
        return [
            text[match.start() : match.end()]
            for match in self.splitter.finditer(masked)
        ]

    def _encode_pieces(self, pieces: pa.BinaryArray) -> pa.ListArray:
        """Encode each piece. An exact vocabulary match becomes that token, even if BPE merges would not produce it."""
        lengths = byte_sizes(pieces)
        exact_ids = pc.index_in(pieces, self.tokens).fill_null(TOMBSTONE).to_numpy()
        offsets = lengths_to_offsets(lengths)
        match_indices = np.flatnonzero(exact_ids != TOMBSTONE)
        piece_bytes = np.frombuffer(pieces.buffers()[2], np.uint8, offsets[-1])
        merged = merge_pieces(self.byte_ranks[piece_bytes], offsets, self.pairs)
        merged[ragged_range(offsets[match_indices], lengths[match_indices])] = TOMBSTONE
        merged[offsets[match_indices]] = exact_ids[match_indices]
        token_positions = np.flatnonzero(merged != TOMBSTONE)
        return as_lists(
            merged[token_positions].astype(np.int32),
            np.searchsorted(token_positions, offsets),
        )


def encode(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Encode text as token ids. Null or empty text gives an empty array, and special tokens are treated as plain text."""
    return make_text_udf(vocabulary.encode, "array<int>", _SLICE_BYTES)(text)


def decode(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode token ids to bytes. A null array gives empty bytes; a null or unknown id fails the job."""

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        return vocabulary.decode(id_lists)

    return arrow_udf(decode_batch, "binary")(ids)


def tokenize(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode ``text`` and decode it again in one pass, with one output row per input row and no shuffle.

    Adds or replaces ``ids``, ``n_tokens``, ``ids_sha256`` (of the ids as little-endian unsigned 32-bit integers) and
    ``decoded_sha256``, which equals the text's SHA-256 if the round trip is lossless. Null text is treated as empty.
    """

    def round_trip(texts: list[str]) -> pa.StructArray:
        ids = vocabulary.encode(texts)
        flat_ids, offsets = flatten_lists(ids)
        packed_ids = np.split(flat_ids.astype("<u4"), offsets[1:-1])
        return as_structs(
            ids=ids,
            n_tokens=np.diff(offsets),
            ids_sha256=pa.array(
                [hashlib.sha256(row).hexdigest() for row in packed_ids]
            ),
            decoded_sha256=pa.array(
                [
                    hashlib.sha256(row.as_buffer()).hexdigest()
                    for row in vocabulary.decode(ids)
                ]
            ),
        )

    return_type = (
        "ids array<int>, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    )
    return with_fields(
        docs, make_text_udf(round_trip, return_type, _SLICE_BYTES)("text")
    )


def _post_unicode_16_mask() -> np.ndarray:
    """Return a mask of letters and digits known to ``regex`` but not in Unicode 16, which tiktoken and Arrow use."""
    mask = character_mask(r"[\p{L}\p{N}]")
    alnum_points = np.flatnonzero(mask)
    mask[alnum_points] = ~pc.utf8_is_alnum(
        list(map(chr, alnum_points.tolist()))
    ).to_numpy(zero_copy_only=False)
    return mask
