"""Join a narrow lookup table to a text table while shuffling as little text as possible.

The lookup table is materialized and counted first. Its size determines the join strategy but never affects the result:

1. A small table is broadcast, so no text is shuffled.
2. For a larger table, a blocked Bloom filter (Putze et al., 2007) of at most 32 MB is broadcast, and only rows that
   pass it are shuffled. If the result needs the remaining rows, a second scan reads them without a shuffle.
3. A table that would saturate the filter uses a shuffle hash join, which shuffles every text once.
"""

import math
import operator
from functools import reduce
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    call_function,
    col,
    getbit,
    lit,
    shiftright,
    xxhash64,
)

from tillcast.llm.frames import unique_column_name
from tillcast.sources.folders import materialize

BROADCAST_ROWS_SETTING = "spark.tillcast.broadcastRows"
DEFAULT_BROADCAST_ROWS = 400_000

# A key sets one bit in each 64-bit word of its block.
_BLOCK_WORDS = 8
_MAX_BLOCKS = 1 << 19

# The false positive rate is about 0.1% at 32 keys per block and about one third at 128.
_KEYS_PER_BLOCK = 32
MOST_FILTERED_ROWS = 128 * _MAX_BLOCKS


def join_lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: Literal["inner", "left", "anti"] = "inner",
) -> DataFrame:
    """Join ``rows`` to a lookup table of bounded row width. The join key must have the same type on both sides."""
    materialized_df = materialize(lookup_df)
    count = materialized_df.count()
    if count <= int(
        rows.sparkSession.conf.get(BROADCAST_ROWS_SETTING, str(DEFAULT_BROADCAST_ROWS))
    ):
        return rows.join(materialized_df.hint("broadcast"), key, how)
    if count > MOST_FILTERED_ROWS:
        return rows.join(materialized_df.hint("shuffle_hash"), key, how)
    candidates_df, unmatched_df = split_by_bloom_filter(
        rows, materialized_df, key, count
    )
    joined_df = candidates_df.join(materialized_df.hint("shuffle_hash"), key, how)
    return (
        joined_df
        if how == "inner"
        else joined_df.unionByName(unmatched_df, allowMissingColumns=True)
    )


def split_by_bloom_filter(
    rows: DataFrame, lookup_df: DataFrame, key: str, count: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches and definite non-matches against the ``count`` rows of ``lookup_df``."""
    hash_col, block_col, words_col = temp_cols = [
        unique_column_name(rows, name) for name in ("hashed", "block", "words")
    ]
    num_blocks = min(
        1 << math.ceil(math.log2(count // _KEYS_PER_BLOCK + 1)), _MAX_BLOCKS
    )
    bit_positions = [
        shiftright(hash_col, 6 * word).bitwiseAND(63).cast("int")
        for word in range(_BLOCK_WORDS)
    ]

    def with_block(df: DataFrame) -> DataFrame:
        return df.withColumn(hash_col, xxhash64(key)).withColumn(
            block_col, xxhash64(hash_col).bitwiseAND(num_blocks - 1)
        )

    bitmasks = [
        bit_or(call_function("shiftleft", lit(1).cast("bigint"), bit))
        for bit in bit_positions
    ]
    bloom_df = materialize(
        with_block(lookup_df.select(key))
        .groupBy(block_col)
        .agg(array(*bitmasks).alias(words_col))
    )
    probed_df = with_block(rows).join(bloom_df.hint("broadcast"), block_col, "left")
    all_set = reduce(
        operator.mul,
        [getbit(col(words_col)[word], bit) for word, bit in enumerate(bit_positions)],
    )
    might_match = all_set.eqNullSafe(1)
    return probed_df.filter(might_match).drop(*temp_cols), probed_df.filter(
        ~might_match
    ).drop(*temp_cols)
