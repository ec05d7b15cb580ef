"""Mix sources to target weights using only built-in DataFrame functions.

Each source's documents are shuffled by seed into a stream of words that repeats up to ``max_repeats`` times. Its target
is split into a whole number of equal-sized blocks of that stream: its quota. A document is assigned to the block that
contains its midpoint, so documents are never split and a source misses its target by at most half a document.

``splitting_tree`` allocates the quotas to shards. Each shard takes its ranges from a permutation of the source's blocks
and shuffles the resulting rows. Until the final step, only sizes and hashes are shuffled, not document text.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    regexp_count,
    row_number,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tillcast.llm.frames import unique_column_name
from tillcast.llm.splitting_tree import allocate_quotas
from tillcast.operators.ordering import add_row_numbers
from tillcast.session import get_cpu_bound_partition_count
from tillcast.sources.folders import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Split each source into 2 ** _RANGE_BITS hash ranges so that no single task has to sort a large source.
_RANGE_BITS = 12

# A prime larger than any quota, so multiplying by it modulo a quota permutes the blocks.
_STRIDE = 2_305_843_009_213_693_951


@dataclass(frozen=True)
class MixSettings:
    """Settings for a mix of ``share`` times the input word count, in shards of up to ``shard_blocks`` blocks."""

    share: float = 1.0
    max_repeats: int = 3
    block_words: int = 1024
    shard_blocks: int = 4096
    least_shards: int = 32
    seed: int = 0


def word_count(text: Column | str) -> Column:
    """Count the words separated by ASCII whitespace. Null text counts as 0."""
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("bigint")


def cycled_weights(docs: DataFrame, cycle: Sequence[float] = (1, 2, 3)) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle``, round-robin in code point order with nulls last."""
    sources = materialize(
        docs.select(col("source").isNull().alias("unnamed"), "source").distinct()
    )
    numbered, _ = add_row_numbers(sources, ["unnamed", "source"], "position")
    weight = get(
        lit([float(weight) for weight in cycle]),
        (col("position") % len(cycle)).cast("int"),
    )
    return numbered.select("source", weight.alias("weight"))


def plan_mix(
    docs: DataFrame, weights: DataFrame, settings: MixSettings = MixSettings()
) -> DataFrame:
    """Compute the sampling plan for each row of ``docs``, given a table of ``source`` and ``weight``.

    Returns ``doc_id``, ``source``, ``size`` and ``source_size`` in words, the source's ``target``, the document's
    ``shards`` (one entry per repeat), the number of words ``taken`` and a ``row_key`` hash of the whole row.

    The word budget is split across sources by weight. Each target is capped at ``max_repeats`` times the source's size,
    and the excess is redistributed. Null is treated as a regular source. Sources without a positive weight and texts
    without words, including nulls, are never sampled. Duplicate rows count as separate documents. The plan is
    deterministic for the same rows and seed, regardless of row order or partitioning.
    """
    # Wrap the join key in a struct to make the joins null-safe.
    source = struct("source").alias("source")
    sort_key = xxhash64(lit(settings.seed), "doc_id", "text").alias("draw")
    doc_stats = materialize(
        docs.select(
            "doc_id", source, word_count("text").alias("size"), sort_key, _row_key(docs)
        )
    )
    doc_stats = doc_stats.withColumn("stretch", shiftright("draw", 64 - _RANGE_BITS))
    range_sizes = materialize(
        doc_stats.groupBy("source", "stretch").agg(F.sum("size").alias("words"))
    )

    source_sizes = range_sizes.groupBy("source").agg(
        F.sum("words").alias("source_size")
    )
    weighted = source_sizes.join(
        weights.groupBy(source).agg(F.max("weight").alias("weight")), "source", "left"
    )
    sources = _with_targets(
        materialize(weighted.withColumn("weight", greatest("weight", lit(0.0)))),
        settings,
    )
    sources = sources.withColumn("quota", ceil(col("target") / settings.block_words))

    block_width = coalesce(try_divide("target", "quota"), lit(settings.block_words))
    block = floor((col("middle") + col("repeat") * col("source_size")) / block_width)
    # The blocks are exploded from a small table, so without the hint Spark would underestimate and broadcast them.
    block_shards = _assign_blocks_to_shards(sources, settings).hint("shuffle_hash")
    assignments = (
        _with_stream_positions(doc_stats, range_sizes.join(sources, "source"))
        .withColumn("repeat", explode(sequence(lit(0), lit(settings.max_repeats - 1))))
        .withColumn("block", block)
        .join(block_shards, ["source", "block"], "left")
    )
    shards = sort_array(collect_list(when(col("size") > 0, col("shard"))))
    doc_cols = ["doc_id", "size", "source_size", "target", "row_key"]
    return (
        assignments.groupBy("source", "stretch", "place", *doc_cols)
        .agg(shards.alias("shards"))
        .select(
            *doc_cols,
            "source.source",
            "shards",
            (col("size") * size("shards")).alias("taken"),
        )
    )


def mix(
    docs: DataFrame,
    weights: DataFrame,
    settings: MixSettings = MixSettings(),
    name: str = "shard",
) -> DataFrame:
    """Return the rows sampled by ``plan_mix``, once per repeat, adding or replacing the shard column ``name``.

    Each shard is in a single partition in shuffled order, ready for ``write.partitionBy(name)``.
    """
    high, low, shard, order = temp_cols = [
        unique_column_name(docs, stem) for stem in ("high", "low", "shard", "order")
    ]
    assignments = plan_mix(docs, weights, settings).select(
        "row_key", posexplode("shards").alias("repeat", "shard")
    )
    assignments = assignments.select(
        "row_key.*", "shard", xxhash64(lit(settings.seed), "row_key", "repeat")
    )
    num_partitions = max(
        settings.least_shards,
        int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    row_key = _row_key(docs)
    # Using two numeric keys instead of one struct avoids reshuffling the text between deduplication and the join.
    deduplicated = docs.withColumns(
        {high: row_key["high"], low: row_key["low"]}
    ).dropDuplicates([high, low])
    joined = deduplicated.join(assignments.toDF(*temp_cols).hint("merge"), [high, low])
    shuffled = joined.repartitionById(num_partitions, shard).sortWithinPartitions(
        shard, order
    )
    return shuffled.withColumn(name, col(shard)).drop(*set(temp_cols) - {name})


def _row_key(docs: DataFrame) -> Column:
    """Build a 128-bit hash of all columns that identifies each distinct row."""
    columns = [
        col(f"`{name.replace('`', '``')}`").cast("string") for name in docs.columns
    ]
    parts = [part for column in columns for part in (column.isNull(), column)]
    return struct(
        xxhash64(*parts).alias("high"), xxhash64(*parts[::-1], lit(1)).alias("low")
    ).alias("row_key")


def _with_targets(sources: DataFrame, settings: MixSettings) -> DataFrame:
    """Add ``target`` by water-filling: raise the words per unit weight until uncapped sources use up the budget."""
    weight = col("weight")
    max_words = col("source_size") * float(settings.max_repeats)
    rate = 0.0
    while True:
        is_capped = (weight > 0) & (max_words <= weight * rate)
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, max_words).otherwise(0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        next_rate = (
            (total_words * settings.share - capped_words) / uncapped_weight
            if uncapped_weight
            else rate
        )
        if next_rate <= rate:
            return sources.withColumn("target", least(max_words, weight * rate))
        rate = next_rate


def _with_stream_positions(doc_stats: DataFrame, range_sizes: DataFrame) -> DataFrame:
    """Add ``place`` (row number in the hash range) and ``middle`` (the document's midpoint in its source's stream)."""
    range_offset = F.sum("words").over(
        Window.partitionBy("source").orderBy("stretch")
    ) - col("words")
    range_window = Window.partitionBy("source", "stretch").orderBy("draw", "row_key")
    running_total = F.sum("size").over(
        range_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return doc_stats.join(
        range_sizes.withColumn("earlier", range_offset), ["source", "stretch"]
    ).withColumns(
        {
            "place": row_number().over(range_window),
            "middle": col("earlier") + running_total - col("size") / 2,
        }
    )


def _assign_blocks_to_shards(sources: DataFrame, settings: MixSettings) -> DataFrame:
    """Return one row of ``source``, ``block`` and ``shard`` for every block in each source's quota."""
    total_blocks = sources.agg(F.sum("quota")).first()[0] or 0
    num_shards = max(settings.least_shards, -(-total_blocks // settings.shard_blocks))
    quotas = sources.select("source", "quota")
    block_ranges = allocate_quotas(quotas, num_shards, settings.seed).join(
        quotas, "source"
    )
    strided_rank = col("rank").cast("decimal(18, 0)") * _STRIDE + xxhash64(
        lit(settings.seed), "source"
    )
    return (
        block_ranges.repartition(
            get_cpu_bound_partition_count(sources.sparkSession), "source", "shard"
        )
        .withColumn(
            "rank", explode(sequence("first", col("first") + col("blocks") - 1))
        )
        .select(
            "source",
            pmod(strided_rank, col("quota")).cast("bigint").alias("block"),
            "shard",
        )
    )
