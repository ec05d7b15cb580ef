"""Market basket analysis: baskets, item co-occurrence and frequent itemsets."""

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    greatest,
    lit,
    sequence,
    sort_array,
    stack,
    struct,
)

from tillcast.schemas import FACT_MEASURES
from tillcast.session import get_cpu_bound_partition_count
from tillcast.sources.folders import materialize

_BASKET_CONTEXT_COLUMNS = (
    "shop_id",
    "transaction_id",
    "date_time",
    "weekday_weekend",
    *FACT_MEASURES,
    "is_holiday",
)

# Minimum block size and maximum number of blocks when splitting a basket.
_BLOCK_ITEMS, _MOST_BLOCKS = 32, 64


def build_baskets_with_context(fact: DataFrame) -> DataFrame:
    """Collect items per receipt and context, in line order, keeping duplicate and null items.

    Rows with missing context values are dropped.
    """
    return (
        fact.dropna(subset=_BASKET_CONTEXT_COLUMNS)
        .groupBy(*_BASKET_CONTEXT_COLUMNS)
        .agg(
            F.min("line_no").alias("first_line_no"),
            sort_array(collect_list(struct("line_no", "item_id")))["item_id"].alias(
                "item_ids"
            ),
        )
        .select("first_line_no", *_BASKET_CONTEXT_COLUMNS, "item_ids")
    )


def build_item_sets(fact: DataFrame) -> DataFrame:
    """Return one row per receipt with its sorted, distinct ``item_ids``. Lines are deduplicated before the shuffle."""
    lines = fact.filter(col("transaction_id").isNotNull() & col("item_id").isNotNull())
    receipts = lines.groupBy("shop_id", "transaction_id").agg(
        sort_array(collect_set("item_id")).alias("item_ids")
    )
    return receipts.select("item_ids")


def compute_co_occurrences(baskets: DataFrame) -> DataFrame:
    """Compute the count, confidence and lift of each item pair that shares a basket, in both directions.

    ``baskets`` comes from ``build_item_sets``. Each basket is split into blocks, and each pair of blocks forms a tile.
    Identical tiles are aggregated, and are exploded only after that shuffle. The task that holds a large basket thus
    does work linear in its size, and pair generation is distributed across the cluster.
    """
    basket_size = array_size("item_ids")
    block_size = greatest(
        ceil(basket_size / _MOST_BLOCKS).cast("int"), lit(_BLOCK_ITEMS)
    )
    block_starts = sequence(lit(1), basket_size, block_size)
    is_first_tile = col("_other") == 1
    tiles = materialize(
        baskets.withColumn("_own", explode(block_starts))
        .withColumn("_other", explode(sequence("_own", basket_size, block_size)))
        .groupBy(
            F.slice("item_ids", "_own", block_size).alias("items"),
            F.slice("item_ids", "_other", block_size).alias("later"),
        )
        .agg(count("*").alias("baskets"), count_if(is_first_tile).alias("begun"))
    )
    num_baskets = tiles.agg(F.sum("begun")).scalar()
    item = explode("items").alias("item")
    item_counts = (
        tiles.filter("items = later")
        .select(item, "baskets")
        .groupBy("item")
        .agg(F.sum("baskets"))
    )
    repartitioned = tiles.repartition(
        get_cpu_bound_partition_count(baskets.sparkSession), "items", "later"
    )
    pairs = repartitioned.select(item, "later", "baskets").select(
        "item", explode("later").alias("partner"), "baskets"
    )
    pair_counts = (
        pairs.filter("item < partner")
        .groupBy("item", "partner")
        .agg(F.sum("baskets").alias("together"))
    )
    both_directions = stack(lit(2), "item", "partner", "partner", "item").alias(
        "item_a", "item_b"
    )

    confidence = col("together") / col("baskets_a")
    return (
        pair_counts.select(both_directions, "together")
        .join(item_counts.toDF("item_a", "baskets_a"), "item_a")
        .join(item_counts.toDF("item_b", "baskets_b"), "item_b")
        .select("item_a", "item_b", "together", "baskets_a", "baskets_b")
        .withColumns(
            {
                "confidence": confidence,
                "lift": confidence * num_baskets / col("baskets_b"),
            }
        )
    )


def find_frequent_itemsets(baskets: DataFrame, min_support: float) -> DataFrame:
    """Find the itemsets that meet ``min_support`` in the output of ``build_item_sets``, with their exact counts."""
    baskets = materialize(baskets)
    num_baskets = max(1, baskets.count())
    min_count = max(1, math.ceil(Fraction(str(min_support)) * num_baskets))
    # FP-growth rounds support * count up; subtract half a basket so floating-point error cannot raise the threshold.
    fp_growth = FPGrowth(
        itemsCol="item_ids", minSupport=(min_count - 0.5) / num_baskets
    )
    itemsets = (
        fp_growth.setNumPartitions(get_cpu_bound_partition_count(baskets.sparkSession))
        .fit(baskets)
        .freqItemsets
    )
    return itemsets.select(
        sort_array("items").alias("item_ids"),
        array_size("items").alias("set_size"),
        col("freq").alias("baskets"),
        (col("freq") / num_baskets).alias("support"),
    )
