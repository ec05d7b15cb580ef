"""Exact reports on the fact table."""

from pyspark.sql import DataFrame, SparkSession

from tillcast.operators.baskets import (
    build_baskets_with_context,
    compute_co_occurrences,
    find_frequent_itemsets,
    build_item_sets,
)
from tillcast.operators.counts import sales_by_grain
from tillcast.operators.daily_features import build_daily_training_table
from tillcast.operators.dictionary import add_item_names
from tillcast.operators.reports import (
    compute_baseline_errors,
    rank_monthly_best_sellers,
    find_days_without_sales,
    compute_weather_correlations,
    compute_weekly_profile,
)
from tillcast.operators.splits import in_split
from tillcast.sources.tables import read_fact, read_table


def sales_at_four_grains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate unit sales at each grain used by the forecasting models.

    Returns one row per ``grain``, shop, item and ``period_start`` with a sale. 'item_time' and 'item_day' require a
    non-null item; 'shop_10min' and 'shop_day' count all lines and have a null ``item_id``.
    """
    return sales_by_grain(read_fact(spark, data_dir))


def weather_sales_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each shop's hourly sales with each weather measure.

    Returns one row per shop and measure: the Pearson correlation between hourly unit sales and the hourly maximum
    reading, over the ``hours`` that have both. The correlation is null if either is constant.
    """
    return compute_weather_correlations(read_fact(spark, data_dir))


def hour_of_week_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each shop's sales by weekday and hour, for baking and staff schedules.

    Returns one row per shop, weekday and hour with a sale. ``mean_sales`` is per trading day, so it includes hours with
    zero sales but excludes closed days. ``peak_sales`` is the maximum, first reached on ``peak_date``.
    """
    return compute_weekly_profile(read_fact(spark, data_dir))


def shop_silent_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each shop's daily sales, since a missing upload silently shifts all its lag features.

    Returns one row per shop and date with no sales between its first and last sale. ``reason`` is 'usually_closed' if
    the shop trades on that weekday less than half the time, else 'holiday' on an exact holiday date, else 'unexplained'.
    """
    return find_days_without_sales(
        read_fact(spark, data_dir), read_table(spark, data_dir, "holidays")
    )


def top_items_per_shop(
    spark: SparkSession, data_dir: str, *, count: int = 10
) -> DataFrame:
    """Rank each shop's best-selling items by month.

    Returns the top ``count`` items by units sold per shop and month, with their name and ``share`` of the shop's item
    sales that month. Ties are broken by ascending ``item_id``.
    """
    top_items_df = rank_monthly_best_sellers(read_fact(spark, data_dir), count)
    with_names_df = add_item_names(
        top_items_df, read_table(spark, data_dir, "item_dictionary")
    )
    return with_names_df.select(
        "shop_id", "month_start", "place", "item_id", "item", "sales", "share"
    )


def baseline_forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate naive lag and rolling-mean forecasts as baselines for the daily models.

    Returns one row per baseline and shop over the 'test' rows of ``strategic_features``, plus an overall row per
    baseline with a null ``shop_id``.
    """
    return compute_baseline_errors(
        build_daily_training_table(read_fact(spark, data_dir)).filter(in_split("test"))
    )


def build_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each transaction's lines into one row for market basket analysis.

    ``item_ids`` preserves line order, duplicates and nulls. Lines with a missing transaction ID, timestamp, day type or
    weather are dropped, and a transaction that spans two minutes produces two baskets.
    """
    return build_baskets_with_context(read_fact(spark, data_dir))


def basket_item_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute co-occurrence counts, confidence and lift for item pairs.

    Returns one row per ordered pair that shares a transaction. ``confidence`` is the fraction of transactions with
    ``item_a`` that also contain ``item_b``, and ``lift`` divides that by the support of ``item_b``.
    """
    return compute_co_occurrences(build_item_sets(read_fact(spark, data_dir)))


def frequent_itemsets(
    spark: SparkSession, data_dir: str, *, min_support: float = 0.001
) -> DataFrame:
    """Mine frequent itemsets of any size, such as candidates for a meal deal.

    Returns one row per itemset found in at least ``min_support`` of all transactions, with its exact count. Items are
    deduplicated within each transaction.
    """
    return find_frequent_itemsets(
        build_item_sets(read_fact(spark, data_dir)), min_support
    )
