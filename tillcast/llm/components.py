"""Distributed connected components and the duplicate classes derived from them.

Spark's skew join optimization only applies if neither side comes directly from an aggregation. Wherever a large
component could skew a join, the aggregated side is therefore materialized first.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    monotonically_increasing_id,
    posexplode,
    struct,
)

from tillcast.sources.folders import materialize


def distinct_contents(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Deduplicate by ``content``, adding ``first_id`` (minimum ``id``), ``copies`` (row count) and a ``node`` id.

    ``extra_columns`` must be functionally dependent on ``content``. Node ids are nondeterministic, so materialize the
    result before reusing them.
    """
    contents = df.groupBy("content", *extra_columns).agg(
        F.min("id").alias("first_id"), count("*").alias("copies")
    )
    return contents.withColumn("node", monotonically_increasing_id())


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``component``, the smallest node connected to it.

    Component roots have no row. Alternates large-star and small-star steps (Kiveris et al., 2014), which converges in
    a logarithmic number of rounds in practice. Each step is a min aggregation and a join, so no task has to hold a
    node's adjacency list in memory.
    """
    edges = materialize(_orient_edges(edges))
    while not _is_star_forest(edges):
        # Large-star: connect each node's larger neighbours to its minimum neighbour.
        min_neighbours = materialize(
            edges.groupBy(col("node").alias("component")).agg(
                F.min("component").alias("least")
            )
        )
        edges = _orient_edges(
            edges.join(min_neighbours, "component", "left").select(
                "node", coalesce("least", "component")
            )
        )
        # Small-star: connect each node and its smaller neighbours to its minimum neighbour.
        min_neighbours = edges.groupBy("node").agg(F.min("component").alias("least"))
        edges = materialize(
            _orient_edges(
                min_neighbours.union(
                    edges.join(min_neighbours, "node").select("component", "least")
                )
            )
        )
    return edges


def with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add the ``component`` of each row's ``node``."""
    return df.join(components, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )


def duplicate_classes(contents: DataFrame, components: DataFrame) -> DataFrame:
    """Assign each ``content`` and ``node`` to its duplicate class.

    ``class_size`` is the class's row count. ``class_id`` and ``first_content`` come from its first row, ordered by id
    (nulls last), then by content.
    """
    members = with_component(
        contents.select("content", "node", "first_id", "copies"), components
    )
    sort_key = struct(
        col("first_id").isNull().alias("unnumbered"), "first_id", "content"
    )
    classes = members.groupBy("component").agg(
        F.min(sort_key).alias("first"),
        F.sum("copies").alias("rows"),
        count("*").alias("nodes"),
    )
    representative = coalesce("first", sort_key)
    return members.join(
        materialize(classes.filter("nodes > 1")), "component", "left"
    ).select(
        "content",
        "node",
        representative["first_id"].alias("class_id"),
        representative["content"].alias("first_content"),
        coalesce("rows", "copies").alias("class_size"),
    )


def _orient_edges(edges: DataFrame) -> DataFrame:
    """Direct each edge from its larger node to its smaller one, dropping duplicates and self-loops."""
    pairs = edges.toDF("one", "other").filter("one <> other")
    return pairs.select(
        greatest("one", "other").alias("node"), least("one", "other").alias("component")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that every node with an outgoing edge has degree one."""
    endpoints = edges.select(
        posexplode(array("component", "node")).alias("points", "end")
    )
    return (
        endpoints.groupBy("end")
        .agg((F.max("points") * count("*")).alias("edges"))
        .filter("edges > 1")
        .isEmpty()
    )
