"""Approximate aggregations using bounded-size sketches that are built per task and merged by Spark."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    explode,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    pmod,
    spark_partition_id,
    struct,
    to_date,
    weekday,
    xxhash64,
)

from tillcast.functions.clock import month_start, week_start
from tillcast.functions.values import nan_to_null_columns
from tillcast.operators.counts import (
    filter_item_sales,
    sales_by_item_day,
    filter_timestamped_sales,
    units_sold,
)
from tillcast.schemas import FACT_MEASURES

# 2**14 HyperLogLog registers: at most 8 KB per sketch, for a standard error of 0.8%.
_REGISTER_BITS = 14

# Approximate quantiles have a relative rank error of at most 1 / accuracy.
_RANK_ACCURACY = 1000

# Sketches are pre-aggregated in this many groups, so that no task merges a sketch from every input partition.
_NUM_MERGE_GROUPS = 256

# Each merge group is reduced to this many quantiles, which adds at most half a quantile interval to the rank error.
_QUANTILES_PER_GROUP = 250


def weekly_receipt_sketches(fact: DataFrame) -> DataFrame:
    """Compute exact ``sales`` and a mergeable HyperLogLog ``sketch`` of distinct receipts per item and week."""
    lines = filter_item_sales(fact).filter(col("transaction_id").isNotNull())
    return lines.groupBy(
        "item_id", week_start(to_date("date_time")).alias("week_start")
    ).agg(
        units_sold(),
        hll_sketch_agg(xxhash64("shop_id", "transaction_id"), _REGISTER_BITS).alias(
            "sketch"
        ),
    )


def estimate_receipt_counts(weekly_sketches: DataFrame) -> DataFrame:
    """Estimate each item's distinct ``transactions`` per week and overall. Overall rows have a null ``week_start``."""
    overall = weekly_sketches.groupBy("item_id").agg(
        F.sum("sales").alias("sales"), hll_union_agg("sketch").alias("sketch")
    )
    sketches = weekly_sketches.unionByName(overall, allowMissingColumns=True)
    return sketches.withColumn("transactions", hll_sketch_estimate("sketch")).drop(
        "sketch"
    )


def estimate_demand_quantiles(fact: DataFrame, percentiles: Sequence[int]) -> DataFrame:
    """Estimate percentiles of daily sales per item and weekday across all shops, as ``p<percent>`` columns."""
    summaries = (
        sales_by_item_day(fact)
        .groupBy("item_id", weekday("sale_date").alias("weekday"))
        .agg(
            count("*").alias("shop_days"),
            percentile_approx(
                "sales", [percent / 100 for percent in percentiles], _RANK_ACCURACY
            ).alias("_estimates"),
            F.max("sales").alias("max_sales"),
        )
    )
    estimates = [
        get("_estimates", index).alias(f"p{percent}")
        for index, percent in enumerate(percentiles)
    ]
    return summaries.select("item_id", "weekday", "shop_days", *estimates, "max_sales")


def estimate_weather_quantiles(
    fact: DataFrame, percentiles: Sequence[int]
) -> DataFrame:
    """Estimate monthly ``percentiles`` of each weather measure over the fact rows.

    Each merge group is reduced to evenly spaced quantiles per month, which are then merged, weighted by row count.
    """
    fractions = lit(
        [(i + 0.5) / _QUANTILES_PER_GROUP for i in range(_QUANTILES_PER_GROUP)]
    )
    summaries = [
        struct(
            count(measure).alias("rows"),
            percentile_approx(measure, fractions, _RANK_ACCURACY).alias("points"),
        )
        for measure in FACT_MEASURES
    ]
    partial_quantiles = (
        filter_timestamped_sales(fact)
        .withColumns(nan_to_null_columns(FACT_MEASURES))
        .groupBy(month_start("date_time").alias("month_start"), _merge_group_id())
        .agg(
            *[
                summary.alias(measure)
                for summary, measure in zip(summaries, FACT_MEASURES, strict=True)
            ]
        )
        .unpivot("month_start", list(FACT_MEASURES), "measure", "summary")
        .select(
            "month_start",
            "measure",
            "summary.rows",
            explode("summary.points").alias("point"),
        )
    )
    month_window = Window.partitionBy("month_start", "measure")
    weights = {
        "_all": F.sum("rows").over(month_window),
        "_reached": F.sum("rows").over(month_window.orderBy("point")),
    }
    return (
        partial_quantiles.withColumns(weights)
        .withColumn("percent", explode(lit(list(percentiles))))
        .filter(100 * col("_reached") >= col("percent") * col("_all"))
        .groupBy("month_start", "measure", "percent")
        .agg(
            (F.max("_all") / _QUANTILES_PER_GROUP).cast("bigint").alias("present"),
            F.min("point").alias("estimate"),
        )
    )


def find_heavy_hitters(
    lines: DataFrame, min_share: float, tolerance: float
) -> DataFrame:
    """Find all items in at least ``min_share`` of the lines with an item, and none below ``min_share - tolerance``.

    A sketch with m counters has an error of at most 3.5 / m of the line count; it is sized for half the tolerance.
    """
    num_counters = lit(round(7 / tolerance))
    top_k = lit(round(1 / (min_share - tolerance)) + 1)
    partial_sketches = (
        lines.filter(col("item").isNotNull())
        .groupBy(_merge_group_id())
        .agg(
            units_sold(),
            call_function("approx_top_k_accumulate", col("item"), num_counters).alias(
                "summary"
            ),
        )
    )
    # Without a grouping key, Spark would try to merge the empty sketch of an empty partition, and fail.
    merged = partial_sketches.groupBy(lit(True)).agg(
        F.sum("sales").alias("total_sales"),
        call_function("approx_top_k_combine", col("summary"), num_counters).alias(
            "summary"
        ),
    )
    top_items = inline(call_function("approx_top_k_estimate", col("summary"), top_k))
    estimates = merged.select(top_items.alias("item", "estimated_sales"), "total_sales")
    return estimates.filter(
        col("estimated_sales") >= (min_share - tolerance / 2) * col("total_sales")
    )


def _merge_group_id() -> Column:
    return pmod(spark_partition_id(), lit(_NUM_MERGE_GROUPS))
