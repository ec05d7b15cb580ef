"""An inverted index from trigrams of lowercased text to document ids, built and searched with DataFrame functions.

Posting lists are partitioned into blocks of 4,096 consecutive ids. A trigram that occurs in every document therefore
produces many short lists rather than one long one, and each block is searched independently.
"""

from collections.abc import Collection, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_sort,
    array_union,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    inline,
    lit,
    lower,
    map_from_entries,
    regexp_extract_all,
    shiftright,
    struct,
    try_element_at,
)

from tillcast.llm.frames import let
from tillcast.llm.trigram_queries import AllOf, Query, trigrams_in

_BLOCK_BITS = 12


def posting_id() -> Column:
    """Return the id used to index a row. Null ids map to 0, and rows that share an id are matched together."""
    return coalesce(col("doc_id").cast("bigint"), lit(0))


def posting_lists(
    docs: DataFrame, trigrams: Collection[str] | None = None
) -> DataFrame:
    """Build posting lists (``trigram``, ``block``, ``doc_ids``) for all trigrams or only the given ones.

    The full index can be persisted and reused for any pattern. Null texts and texts shorter than three characters are
    not indexed.
    """
    if trigrams is None:
        doc_trigrams = array_distinct(
            regexp_extract_all(lower("text"), lit("(?s)(?=(...))."), 1)
        )
    else:
        requested = lit(sorted(trigrams)).cast("array<string>")
        doc_trigrams = let(
            lower("text"),
            lambda text: F.filter(requested, lambda trigram: text.contains(trigram)),
        )
    postings = docs.select(
        posting_id().alias("doc_id"), explode(doc_trigrams).alias("trigram")
    )
    block = shiftright("doc_id", _BLOCK_BITS).alias("block")
    return postings.groupBy("trigram", block).agg(
        array_sort(collect_set("doc_id")).alias("doc_ids")
    )


def search(index: DataFrame, queries: Mapping[str, Query]) -> DataFrame:
    """Return each matching ``doc_id`` with its matched query names in ``satisfied``. Each query must have a trigram."""
    trigrams = sorted(set().union(*map(trigrams_in, queries.values())))
    blocks = (
        index.filter(col("trigram").isin(trigrams))
        .groupBy("block")
        .agg(
            map_from_entries(collect_list(struct("trigram", "doc_ids"))).alias("lists")
        )
    )
    results = [
        struct(lit(name).alias("name"), _evaluate(query).alias("found"))
        for name, query in queries.items()
    ]
    hits = blocks.select("block", inline(array(*results))).withColumn(
        "doc_id", explode("found")
    )
    return (
        hits.groupBy("block", "doc_id")
        .agg(collect_list("name").alias("satisfied"))
        .drop("block")
    )


def _evaluate(query: Query) -> Column:
    if isinstance(query, str):
        return coalesce(try_element_at("lists", lit(query)), array())
    return reduce(
        array_intersect if isinstance(query, AllOf) else array_union,
        map(_evaluate, query.parts),
    )
