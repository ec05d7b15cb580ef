"""Near-duplicate text clustering using ProbMinHash, LSH banding and exact verification.

Two texts share an edge if their signatures match in a full band and their exact similarity meets the threshold. A
duplicate class is a connected component of this graph. Candidate pairs are never materialized as rows: texts are
compared in *tiles* of bounded size, and each tile emits only the edges that merge components.

1. Collapse exact duplicates into one node.
2. Compare each node with its *leader*, the smallest node in its buckets. This resolves a cluster of any size at
   linear cost.
3. Exhaustively search only the buckets that still span several classes, skipping comparisons within the largest
   class. This checks every remaining candidate pair that could merge two classes.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    ceil,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tillcast.llm.batches import as_lists, as_strings, flatten_lists, make_text_udf
from tillcast.llm.components import (
    connected_components,
    distinct_contents,
    duplicate_classes,
    with_component,
)
from tillcast.llm.frames import content_digest, null_to_empty, unique_column_name
from tillcast.llm.lookups import join_lookup
from tillcast.llm.probminhash import (
    ExactSimilarity,
    band_keys,
    shingle,
    compute_signatures,
)
from tillcast.llm.words import character_mask, folding_table
from tillcast.sources.folders import materialize

# Per-row overhead added to each text's size. Limits the number of very short texts in a tile.
_ROW_BYTES = 2048

# Followers only need to be compared with their leader, so partitions can be small, which avoids skew on large clusters.
_MAX_FOLLOWERS = 64

_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class DedupSettings:
    """Similarity, LSH and partitioning settings for near-duplicate detection.

    With 32 bands of 6 registers, the false negative rate is 1 in 17,000 at similarity 0.8 and 1 in 3e10 at 0.9.
    A tile holds two partitions of about ``part_bytes`` of text each.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_registers: int = 6
    part_bytes: int = 1 << 22


def near_duplicate_classes(
    docs: DataFrame, settings: DedupSettings = DedupSettings()
) -> DataFrame:
    """Return ``doc_id``, ``class_id`` (the smallest id in the class), ``class_size`` and ``kept`` for each input row.

    Texts are tokenized on whitespace and lowercased. A text shorter than a shingle matches only texts with the same
    words, and all texts with no words, including nulls, form one class. ``kept`` flags the first row of each class by
    ``doc_id`` (nulls last), along with any rows that have the same id and text. Other columns are ignored.
    """
    return _assign_duplicate_classes(docs, settings).drop("content")


def drop_near_duplicates(
    docs: DataFrame, settings: DedupSettings = DedupSettings()
) -> DataFrame:
    """Keep exactly one row per class from ``near_duplicate_classes``, preserving all columns of ``docs``."""
    key_col = unique_column_name(docs, "row")
    key_expr = _row_key(col("doc_id"), content_digest("text"))
    duplicates = _assign_duplicate_classes(docs, settings).filter("class_size > 1")
    key_counts = materialize(
        duplicates.groupBy(
            _row_key(col("doc_id"), col("content")).alias(key_col), "kept"
        ).count()
    )
    keyed = docs.withColumn(key_col, key_expr)
    unique_rows = join_lookup(
        keyed,
        key_counts.filter("not kept or count > 1").select(key_col),
        key_col,
        "anti",
    )
    deduped_rows = join_lookup(
        keyed, key_counts.filter("kept and count > 1").select(key_col), key_col
    ).dropDuplicates([key_col])
    return unique_rows.union(deduped_rows).drop(key_col)


def _row_key(doc_id: Column, content: Column) -> Column:
    """Build a null-safe join key from a document's id and content digest."""
    return struct(doc_id.alias("id"), content.alias("content"))


def _assign_duplicate_classes(docs: DataFrame, settings: DedupSettings) -> DataFrame:
    folding = folding_table(~character_mask(r"\s"))
    num_registers = settings.bands * settings.band_registers

    def compute_buckets(texts: list[str]) -> pa.ListArray:
        signatures = compute_signatures(
            shingle(texts, folding, settings.shingle_words), num_registers
        )
        return as_lists(
            band_keys(signatures, settings.bands).ravel(),
            np.arange(len(texts) + 1) * settings.bands,
        )

    rows = docs.select(
        col("doc_id").alias("id"), content_digest("text").alias("content"), "text"
    )
    cost = octet_length(null_to_empty("text")).cast("bigint") + _ROW_BYTES
    buckets = make_text_udf(compute_buckets, "array<bigint>")("text")
    sketches = materialize(
        rows.select("id", "content", cost.alias("cost"), buckets.alias("buckets"))
    )
    contents = materialize(distinct_contents(sketches, "cost", "buckets"))
    members = materialize(_find_bucket_collisions(contents))
    texts = materialize(_get_candidate_texts(members, contents, rows))
    costs = contents.select("node", "cost")

    def find_edges(tiles: DataFrame) -> DataFrame:
        tile_texts = join_lookup(texts, tiles, "node").drop("node")
        return tile_texts.groupBy("tile").applyInArrow(
            lambda tile: _find_tile_edges(tile, folding, settings),
            "one long, other long",
        )

    initial_components = _cluster_by_leader(members, costs, find_edges, settings)
    components = connected_components(
        initial_components.union(
            find_edges(_unsettled_tiles(members, initial_components, costs, settings))
        )
    )
    is_kept = col("id").eqNullSafe(col("class_id")) & (
        col("content") == col("first_content")
    )
    classified = sketches.select("id", "content").join(
        duplicate_classes(contents, components), "content"
    )
    return classified.select(
        col("id").alias("doc_id"),
        "content",
        "class_id",
        "class_size",
        is_kept.alias("kept"),
    )


def _find_bucket_collisions(contents: DataFrame) -> DataFrame:
    """Return ``bucket``, ``node`` and ``leader`` (the bucket's smallest node) for buckets with at least two nodes."""
    members = contents.select("node", explode("buckets").alias("bucket"))
    buckets = members.groupBy("bucket").agg(
        F.min("node").alias("leader"), count("*").alias("nodes")
    )
    # Materialize the aggregate so the join reads a plain table and Spark can split skewed buckets.
    return members.join(
        materialize(buckets.filter("nodes > 1").drop("nodes")).hint("shuffle_hash"),
        "bucket",
    )


def _get_candidate_texts(
    members: DataFrame, contents: DataFrame, rows: DataFrame
) -> DataFrame:
    """Return one row with ``text`` and ``buckets`` for each node that shares a bucket."""
    candidates = join_lookup(contents, members.select("node").distinct(), "node")
    keys = candidates.select(
        _row_key(col("first_id"), col("content")).alias("key"), "node"
    )
    texts = join_lookup(
        rows.select(_row_key(col("id"), col("content")).alias("key"), "text"),
        keys,
        "key",
    )
    return (
        texts.select("node", "text")
        .dropDuplicates(["node"])
        .join(candidates.select("node", "buckets"), "node")
    )


def _partition_by_cost(
    nodes: DataFrame, costs: DataFrame, group_cols: list[str], settings: DedupSettings
) -> tuple[DataFrame, ...]:
    """Hash each group's nodes into bounded-cost partitions. Return nodes with ``part`` and groups with ``parts``."""
    nodes = materialize(nodes.join(costs, "node"))
    groups = materialize(
        nodes.groupBy(group_cols).agg(
            ceil(F.sum("cost") / settings.part_bytes).alias("parts")
        )
    )
    return (
        nodes.join(groups, group_cols).withColumn(
            "part", pmod(xxhash64("node"), "parts")
        ),
        groups,
    )


def _cluster_by_leader(
    members: DataFrame,
    costs: DataFrame,
    find_edges: Callable[[DataFrame], DataFrame],
    settings: DedupSettings,
) -> DataFrame:
    """Find components using one tile per partition of a leader's followers, with the leader replicated to each.

    If the leader is not similar to a large cluster of its followers, that cluster yields one component per partition.
    The component roots are then compared again, for as long as each round at least halves the number of nodes.
    """
    followers = (
        members.filter("leader < node")
        .groupBy("node")
        .agg(F.min("leader").alias("leader"))
    )
    costs = costs.withColumn(
        "cost", greatest("cost", lit(settings.part_bytes // _MAX_FOLLOWERS))
    )
    components = followers.limit(0)
    while True:
        partitioned, _ = _partition_by_cost(followers, costs, ["leader"], settings)
        tile = xxhash64("leader", "part").alias("tile")
        node = explode(array("leader", "node")).alias("node")
        tiles = (
            partitioned.select(tile, node)
            .distinct()
            .withColumn("component", col("node"))
        )
        components = connected_components(components.union(find_edges(tiles)))

        unmatched = with_component(partitioned.filter("parts > 1"), components).filter(
            "component > leader"
        )
        root_count = count_if(col("component") == col("node"))
        progress = unmatched.groupBy("leader").agg(
            root_count.between(2, count("*") / 2).alias("has_halved")
        )
        active_leaders = materialize(progress.filter("has_halved"))
        if active_leaders.isEmpty():
            return components
        followers = (
            unmatched.filter("component = node")
            .join(active_leaders, "leader")
            .select("node", "leader")
        )


def _unsettled_tiles(
    members: DataFrame, components: DataFrame, costs: DataFrame, settings: DedupSettings
) -> DataFrame:
    """Build tiles covering every pair of nodes in a bucket, except pairs within its largest component (``host``).

    Buckets with the same host are searched together to avoid shuffling a cluster once per band. Non-host
    (``is_guest``) partitions are numbered first, and each tile pairs one of them with a later partition.
    """
    members = with_component(members.drop("leader"), components)
    largest_components = (
        members.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(
            F.max(struct("count", "component"))["component"].alias("host"),
            count("*").alias("components"),
        )
        .filter("components > 1")
    )
    nodes = (
        members.join(materialize(largest_components), "bucket")
        .select("host", "node", "component")
        .distinct()
    )
    is_guest = col("is_guest")
    nodes = nodes.withColumn("is_guest", col("component") != col("host"))
    nodes, partition_counts = _partition_by_cost(
        nodes, costs, ["host", "is_guest"], settings
    )
    guest_parts = F.sum(when(is_guest, col("parts")))
    totals = materialize(
        partition_counts.groupBy("host").agg(
            guest_parts.alias("guests"), F.sum("parts").alias("all")
        )
    )

    partition_id = when(is_guest, col("part")).otherwise(col("guests") + col("part"))
    other_ids = sequence(
        lit(0), when(is_guest, col("all")).otherwise(col("guests")) - 1
    )
    paired = nodes.join(totals, "host").select(
        "*", explode(array_remove(other_ids, partition_id)).alias("other")
    )
    tile = xxhash64(
        "host", least(partition_id, "other"), greatest(partition_id, "other")
    )
    return paired.select(tile.alias("tile"), "node", "component")


def _find_tile_edges(
    tile: pa.Table, folding: np.ndarray, settings: DedupSettings
) -> pa.Table:
    """Verify a tile's candidate pairs and return an edge from each input component to its merged component."""
    similarity = ExactSimilarity(
        shingle(as_strings(tile["text"]), folding, settings.shingle_words)
    )
    buckets = flatten_lists(tile["buckets"])[0].reshape(len(tile), -1)
    components = tile["component"].to_numpy().copy()
    threshold = settings.threshold - _ROUNDING_TOLERANCE
    for row in range(len(tile) - 1):
        later_rows = row + 1 + np.flatnonzero(components[row + 1 :] != components[row])
        candidates = later_rows[np.any(buckets[later_rows] == buckets[row], axis=1)]
        if not len(candidates):
            continue
        similarity.focus(row)
        for candidate in candidates[similarity.upper_bounds(candidates) >= threshold]:
            if (
                components[candidate] != components[row]
                and similarity.to(candidate) >= threshold
            ):
                min_id, max_id = sorted(components[[row, candidate]])
                components[components == max_id] = min_id
    edges = np.unique(
        np.column_stack([tile["component"].to_numpy(), components]), axis=0
    )
    return pa.table({"one": edges[:, 0], "other": edges[:, 1]})
