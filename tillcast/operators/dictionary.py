"""Dictionary encoding for items. Staff enter item names as free text, so no step assumes low cardinality."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collate,
    count,
    lit,
    min_by,
    struct,
    trim,
)

from tillcast.operators.ordering import add_row_numbers
from tillcast.operators.series import Series, block_rows
from tillcast.sources.folders import materialize

MISSING_CODE = -1


def number_items(lines: DataFrame) -> DataFrame:
    """Assign each ``item`` an ``item_id``, starting at 1, in order of first appearance (``first_line_no``)."""
    numbered, _ = add_row_numbers(
        materialize(_summarise_items(lines)), ["first_line_no"], "item_id", start=1
    )
    return numbered.select("item", "item_id", "first_line_no")


def extend_dictionary(dictionary: DataFrame, lines: DataFrame) -> DataFrame:
    """Keep existing item IDs and assign new items the IDs after the current maximum, in order of first appearance."""
    items = materialize(dictionary.join(_summarise_items(lines), "item", "full"))
    items = items.withColumn("is_new", col("item_id").isNull())
    max_item_id = dictionary.agg(F.max("item_id")).first()[0] or 0
    new_items, _ = add_row_numbers(
        items.filter("is_new"), ["first_line_no"], "item_id", start=max_item_id + 1
    )
    extended = items.filter(~col("is_new")).unionByName(new_items)
    return extended.select("item", "item_id", "is_new", "lines").fillna({"lines": 0})


def encode_items(lines: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Replace ``item`` with its ``item_id``, which is null for a null or unknown name.

    A large dictionary cannot be broadcast, and a shuffle join on the name would be skewed by best sellers. In that
    case, hot keys and null names go through a broadcast join, and only the long tail is shuffled.
    """
    lookup = dictionary.select("item", "item_id")
    if lookup.count() <= block_rows(lines.sparkSession):
        return lines.join(lookup, "item", "left").drop("item")

    has_name = col("item").isNotNull()
    item_series = Series(["item"], ()).cut_to_fit(lines.filter(has_name))
    # Safe to broadcast: at most one name per block boundary.
    hot_items = broadcast(
        lookup.join(item_series.cut_table(lines), "item", "left_semi")
    )
    hot_lines = lines.join(hot_items, "item", "left").filter(
        ~has_name | col("item_id").isNotNull()
    )
    tail_lines = (
        lines.filter(has_name)
        .join(hot_items, "item", "left_anti")
        .join(lookup, "item", "left")
    )
    return hot_lines.unionByName(tail_lines).drop("item")


def add_item_names(df: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Add the ``item`` name for each ``item_id``, or null if the ID is not in the dictionary."""
    return df.join(dictionary.select("item", "item_id"), "item_id", "left").select(
        *df.columns, "item"
    )


def build_item_codes(fact: DataFrame) -> DataFrame:
    """Map each ``item_id`` sold to the intraday model's ``item_code``: its zero-based rank, or -1 for a null item."""
    timestamped = fact.filter(col("date_time").isNotNull())
    item_counts = materialize(
        timestamped.groupBy("item_id").agg(count("*").alias("lines"))
    )
    encoded, _ = add_row_numbers(
        item_counts.filter(col("item_id").isNotNull()), ["item_id"], "item_code"
    )
    missing = item_counts.filter(col("item_id").isNull()).withColumn(
        "item_code", lit(MISSING_CODE)
    )
    return encoded.unionByName(missing).select("item_code", "item_id", "lines")


def find_name_variants(lines: DataFrame) -> DataFrame:
    """Find item names that differ only in case, leading or trailing spaces, or Unicode form.

    ``usual_name`` is the most frequent variant, with ties broken by first appearance. ``all_lines`` is the line count
    across all variants.
    """
    items = materialize(_summarise_items(lines)).withColumn(
        "_name", collate(trim("item"), "UNICODE_CI")
    )
    canonical_names = items.groupBy("_name").agg(
        min_by("item", struct(-col("lines"), "first_line_no")).alias("usual_name"),
        F.sum("lines").alias("all_lines"),
    )
    variants = items.join(canonical_names, "_name").filter(
        col("lines") < col("all_lines")
    )
    return variants.select("item", "lines", "usual_name", "all_lines")


def _summarise_items(lines: DataFrame) -> DataFrame:
    named_lines = lines.filter(col("item").isNotNull())
    return named_lines.groupBy("item").agg(
        F.min("line_no").alias("first_line_no"), count("*").alias("lines")
    )
