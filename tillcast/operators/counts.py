"""Sales counts at the four grains that the forecasters use. A period without sales has no row."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    desc,
    inline,
    lit,
    sort_array,
    struct,
    to_date,
)

from tillcast.functions.clock import floor_time, start_of_day
from tillcast.operators.rows import top_n_per_key
from tillcast.schemas import SHOP_ITEM_KEY
from tillcast.session import estimate_partition_count

BIN_MINUTES = 10


def filter_timestamped_sales(fact: DataFrame) -> DataFrame:
    """Keep the fact rows used for shop-level counts: those with a timestamp."""
    return fact.filter(col("date_time").isNotNull())


def filter_item_sales(fact: DataFrame) -> DataFrame:
    """Keep the fact rows used for item-level counts: those with a timestamp and an item ID."""
    return filter_timestamped_sales(fact).filter(col("item_id").isNotNull())


def units_sold() -> Column:
    """Return the ``sales`` aggregate. Each row is one unit, and duplicate rows count as separate sales."""
    return count("*").alias("sales")


def sales_by_item_time(fact: DataFrame) -> DataFrame:
    """Count units sold per shop, item and exact ``date_time``."""
    return (
        filter_item_sales(fact).groupBy(*SHOP_ITEM_KEY, "date_time").agg(units_sold())
    )


def sales_by_item_day(fact: DataFrame) -> DataFrame:
    """Count units sold per shop, item and ``sale_date``."""
    return (
        filter_item_sales(fact)
        .groupBy(*SHOP_ITEM_KEY, to_date("date_time").alias("sale_date"))
        .agg(units_sold())
    )


def sales_by_bin(fact: DataFrame, minutes: int = BIN_MINUTES) -> DataFrame:
    """Count units sold across all items per shop and ``bin_start``."""
    return (
        filter_timestamped_sales(fact)
        .groupBy("shop_id", floor_time("date_time", minutes).alias("bin_start"))
        .agg(units_sold())
    )


def sales_by_day(fact: DataFrame) -> DataFrame:
    """Count units sold across all items per shop and ``sale_date``."""
    return (
        filter_timestamped_sales(fact)
        .groupBy("shop_id", to_date("date_time").alias("sale_date"))
        .agg(units_sold())
    )


def sales_by_grain(fact: DataFrame) -> DataFrame:
    """Count sales at all four grains in one table, using a single shuffle.

    Every period falls within one day, so rows are first repartitioned by shop and day. Map-side aggregation would
    hold a whole file split in memory, as there are more groups than input rows.
    """
    item = col("item_id")
    null_item = lit(None).cast("bigint")
    grains = {
        "item_time": (item, col("date_time")),
        "item_day": (item, start_of_day("date_time")),
        "shop_10min": (null_item, floor_time("date_time", BIN_MINUTES)),
        "shop_day": (null_item, start_of_day("date_time")),
    }
    grain_keys = [
        struct(
            lit(grain).alias("grain"),
            item_id.alias("item_id"),
            period.alias("period_start"),
        )
        for grain, (item_id, period) in grains.items()
    ]
    return (
        filter_timestamped_sales(fact)
        .withColumn("_day", to_date("date_time"))
        .repartition(estimate_partition_count(fact), "shop_id", "_day")
        .select("shop_id", "_day", inline(array(*grain_keys)))
        .filter(item.isNotNull() | col("grain").startswith("shop_"))
        .groupBy("grain", *SHOP_ITEM_KEY, "period_start", "_day")
        .agg(units_sold())
        .drop("_day")
    )


def collect_recent_counts(
    counts: DataFrame, keys: Sequence[str], period: str, length: int
) -> DataFrame:
    """Collect each key's latest ``length`` periods and their sales into a ``recent`` array, oldest first."""
    latest = top_n_per_key(counts, keys, [desc(period)], length)
    return latest.groupBy(*keys).agg(
        sort_array(collect_list(struct(period, "sales"))).alias("recent")
    )


def sum_counts(counts: DataFrame) -> DataFrame:
    """Sum ``sales``, grouping by all other columns."""
    return counts.groupBy(*counts.drop("sales").columns).agg(
        F.sum("sales").alias("sales")
    )


def merge_latest_counts(parts: DataFrame, period: str, length: int) -> DataFrame:
    """Merge a few partial ``collect_recent_counts`` results into the result for the full table.

    This is exact: a period that is among the latest overall is also among the latest of every part that contains it.
    """
    keys = parts.drop("recent").columns
    return collect_recent_counts(
        sum_counts(parts.repartition(*keys).select(*keys, inline("recent"))),
        keys,
        period,
        length,
    )
