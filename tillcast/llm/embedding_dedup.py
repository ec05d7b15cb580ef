"""Cluster near-duplicate vectors using cross-polytope LSH and exact cosine similarity.

Identical vectors are deduplicated into one node. Bucket sizes are first computed from the keys alone, so only vectors
that share a bucket are shuffled for comparison. They are compared in *tiles*: a whole bucket, or a pair of partitions
of a skewed one. Each pair is counted only in its lowest shared bucket, so a tile can return link counts and a spanning
forest instead of pairs.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    collect_list,
    exists,
    explode,
    forall,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from tillcast.llm.batches import as_lists, flatten_lists, offsets_to_row_indices
from tillcast.llm.components import (
    connected_components,
    distinct_contents,
    duplicate_classes,
)
from tillcast.llm.cross_polytope import HashFamily
from tillcast.sources.folders import materialize

_LINK_SCHEMA = "node bigint, root bigint, links bigint"
_HASH_BATCH_SIZE = 256
_KEY_BATCH_SIZE = 2048


@dataclass(frozen=True)
class CosineSettings:
    """LSH settings. ``miss_rate`` is the false negative rate at ``threshold``; it is lower for more similar pairs."""

    threshold: float = 0.95
    miss_rate: float = 1e-3
    probes: int = 4
    part_rows: int = 1024
    seed: int = 0


def near_duplicate_vectors(
    vectors: DataFrame,
    settings: CosineSettings = CosineSettings(),
    key: str = "vec_id",
    column: str = "embedding",
) -> DataFrame:
    """Cluster near-duplicates and return ``key``, ``n_links``, ``component_id`` and ``kept`` for each input row.

    Two rows are linked if they share an LSH bucket and their double-precision cosine similarity meets the threshold.
    ``n_links`` counts a row's direct links, ``component_id`` is the minimum key in its connected component, and
    ``kept`` is true if that is the row's own key. Vectors that are null, empty or zero, or contain a null or non-finite
    value, are never linked, nor are vectors of different dimensions. Duplicate rows count as separate vectors.
    ``component_id`` is null only if every key in the component is null. Other columns are ignored.
    """
    vector = col("vector")
    is_finite = forall(vector, lambda value: F.abs(value) < float("inf"))
    is_valid = (is_finite & exists(vector, lambda value: value != 0)).eqNullSafe(True)
    input_df = vectors.select(col(key).alias("id"), col(column).alias("vector"))
    valid_df = input_df.filter(is_valid).withColumn(
        "content", struct(xxhash64(vector), xxhash64(lit(1), vector))
    )

    family = HashFamily.sized_for(
        input_df.count(),
        settings.threshold,
        settings.miss_rate,
        settings.probes,
        settings.seed,
    )
    distinct_df = materialize(
        distinct_contents(valid_df, "vector").withColumn(
            "buckets", _lsh_buckets(vector, family)
        )
    )
    tiles = _assign_tiles(distinct_df, settings.part_rows).groupBy(
        "bucket", "low", "high"
    )
    edges_df = materialize(
        tiles.applyInArrow(
            lambda tile: _find_tile_edges(tile, settings.threshold), _LINK_SCHEMA
        )
    )

    link_counts_df = edges_df.select("node", "links").union(
        distinct_df.select("node", col("copies") - 1)
    )
    clusters_df = duplicate_classes(
        distinct_df, connected_components(edges_df.select("node", "root"))
    )
    node_stats_df = clusters_df.join(
        link_counts_df.groupBy("node").agg(F.sum("links").alias("n_links")), "node"
    )
    clustered_df = valid_df.join(node_stats_df, "content").select(
        "id", "n_links", "class_id"
    )
    invalid_df = input_df.filter(~is_valid).select("id", lit(0), "id")
    result_df = clustered_df.union(invalid_df).toDF(key, "n_links", "component_id")
    return result_df.withColumn("kept", col(key).eqNullSafe(col("component_id")))


def _lsh_buckets(vector: Column, family: HashFamily) -> Column:
    def hash_batch(batch: pa.Array) -> pa.Array:
        values, offsets = flatten_lists(batch)
        lengths = np.diff(offsets)
        row_indices = []
        keys = []
        for length in np.unique(lengths):
            same_length_rows = np.flatnonzero(lengths == length)
            for chunk in np.array_split(
                same_length_rows, -(-len(same_length_rows) // _HASH_BATCH_SIZE)
            ):
                row_indices.append(chunk)
                keys.append(
                    family.buckets(
                        _normalize_vectors(
                            values[offsets[chunk, None] + np.arange(length)]
                        )
                    )
                )
        ordered_keys = np.concatenate(keys)[np.argsort(np.concatenate(row_indices))]
        return as_lists(
            ordered_keys.ravel(), np.arange(len(batch) + 1) * ordered_keys.shape[1]
        )

    return arrow_udf(hash_batch, "array<bigint>")(vector)


def _assign_tiles(distinct_df: DataFrame, part_rows: int) -> DataFrame:
    """Return one row per vector and tile, with the vector's ``part`` and its lower shared buckets (``lesser``)."""
    members_df = distinct_df.select("node", explode("buckets").alias("bucket"))
    shared_df = members_df.groupBy("bucket").count().filter("count > 1")
    # Materialize the buckets so the join reads a plain scan, which lets Spark split skewed buckets.
    shared_df = materialize(
        shared_df.select("bucket", ceil(col("count") / part_rows).alias("parts"))
    )
    sorted_buckets = sort_array(collect_list(struct("bucket", "parts")))
    node_buckets_df = (
        members_df.join(shared_df.hint("shuffle_hash"), "bucket")
        .groupBy("node")
        .agg(sorted_buckets.alias("shared"))
    )

    exploded_df = distinct_df.join(node_buckets_df, "node").select(
        "*", posexplode("shared").alias("rank", "place")
    )
    exploded_df = exploded_df.withColumn(
        "other", explode(sequence(lit(0), col("place.parts") - 1))
    )
    part = pmod(xxhash64("node"), "place.parts")
    tile_keys = [
        "place.bucket",
        least(part, "other").alias("low"),
        greatest(part, "other").alias("high"),
    ]
    lower_buckets = F.slice("shared.bucket", 1, "rank").alias("lesser")
    return exploded_df.select(
        *tile_keys, part.alias("part"), "node", "copies", "vector", lower_buckets
    )


def _find_tile_edges(tile: pa.Table, threshold: float) -> pa.Table:
    """Return the component root and number of linked rows for each node with links counted in this tile."""
    nodes = tile["node"].to_numpy()
    parts = tile["part"].to_numpy()
    unit_vectors = _normalize_vectors(
        flatten_lists(tile["vector"])[0].reshape(len(tile), -1)
    )
    adjacency = np.triu(unit_vectors @ unit_vectors.T >= threshold, 1)
    if tile["low"][0] != tile["high"][0]:
        adjacency &= parts[:, None] != parts
    if adjacency.any():
        adjacency &= ~_key_overlap_matrix(*flatten_lists(tile["lesser"]))
    adjacency |= adjacency.T
    linked_indices = np.flatnonzero(adjacency.any(axis=1))
    adjacency = adjacency[np.ix_(linked_indices, linked_indices)]
    nodes = nodes[linked_indices]
    link_counts = adjacency @ tile["copies"].to_numpy()[linked_indices]
    return pa.table(
        {
            "node": nodes,
            "root": _label_components(adjacency, nodes),
            "links": link_counts,
        }
    )


def _normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize vectors in double precision, scaling first to avoid overflow and underflow when squaring."""
    scaled = vectors.astype(np.float64) / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _key_overlap_matrix(keys: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a boolean matrix indicating which pairs of distinct ragged rows share a key."""
    _, key_ids, key_counts = np.unique(keys, return_inverse=True, return_counts=True)
    is_shared = key_counts[key_ids] > 1
    columns = np.cumsum(key_counts > 1) - 1
    rows = offsets_to_row_indices(offsets)[is_shared]
    columns = columns[key_ids[is_shared]]
    overlap = np.zeros((len(offsets) - 1,) * 2, bool)
    for batch_start in range(0, columns.max(initial=-1) + 1, _KEY_BATCH_SIZE):
        in_batch = (columns >= batch_start) & (columns < batch_start + _KEY_BATCH_SIZE)
        incidence = np.zeros(
            (len(overlap), columns[in_batch].max() - batch_start + 1), np.float32
        )
        incidence[rows[in_batch], columns[in_batch] - batch_start] = 1
        overlap |= incidence @ incidence.T > 0
    return overlap


def _label_components(adjacency: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Label each row with its component's minimum node, using breadth-first search in ascending node order."""
    roots = nodes.copy()
    unvisited = np.ones(len(nodes), bool)
    for start in np.argsort(nodes):
        frontier = [start] if unvisited[start] else []
        while len(frontier):
            roots[frontier], unvisited[frontier] = nodes[start], False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return roots
