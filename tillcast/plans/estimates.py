"""Approximate reports that accept a small, bounded error in order to shuffle sketches instead of rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillcast.operators.sketches import (
    estimate_demand_quantiles,
    find_heavy_hitters,
    estimate_receipt_counts,
    estimate_weather_quantiles,
    weekly_receipt_sketches,
)
from tillcast.sources.folders import resolve_output_folder
from tillcast.sources.tables import read_fact, read_table, spread


def approx_item_transactions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate the number of distinct receipts containing each item.

    Returns one row per item and week (starting Monday), plus a total per item with a null ``week_start``. ``sales`` is
    exact; ``transactions`` has a standard error of about 1%.

    Totals are computed by merging the sketches in ``weekly_receipt_sketches.parquet``, which works for any week range.
    """
    sketch_folder = (
        resolve_output_folder(spark, out_dir, "approx_item_transactions")
        / "weekly_receipt_sketches.parquet"
    )
    return estimate_receipt_counts(
        sketch_folder.write_parquet(weekly_receipt_sketches(read_fact(spark, data_dir)))
    )


def approx_demand_quantiles(
    spark: SparkSession, data_dir: str, *, percents: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of each item's daily sales at a shop.

    Returns one row per item and weekday, computed over all shop-days with a sale. Each ``p<percent>`` is an observed
    count with a rank error of at most 0.1%.
    """
    return estimate_demand_quantiles(read_fact(spark, data_dir), percents)


def approx_feature_quantiles(
    spark: SparkSession,
    data_dir: str,
    *,
    percents: Sequence[int] = (1, 10, 25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate weather feature percentiles to detect drift from a model's training data.

    Returns one row per month, measure and percentile. Every fact row with a value counts, so busy hours carry more
    weight, as they do in training. Each ``estimate`` has a rank error of at most 0.1%.
    """
    return estimate_weather_quantiles(
        spread(read_table(spark, data_dir, "sales_history")), percents
    )


def approx_best_sellers(
    spark: SparkSession, data_dir: str, *, share: float = 0.01, tolerance: float = 0.002
) -> DataFrame:
    """Find the best sellers (heavy hitters) across all shops in fixed memory, regardless of item name cardinality.

    Reports every raw name with at least ``share`` of the lines that have a name, and none below ``share - tolerance``.
    The error in ``estimated_sales`` is at most ``tolerance`` times the exact ``total_sales``.
    """
    return find_heavy_hitters(
        read_table(spark, data_dir, "till_lines"), share, tolerance
    )
