"""Sliding-window samples for the recurrent networks: ``x`` holds consecutive counts for a shop, ``y`` the next ones.

Sales are aggregated by bin or day first, so even a 24/7 shop has at most 52,704 rows a year in its window partition.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    array_size,
    col,
    lit,
    row_number,
)

from tillcast.operators.counts import collect_recent_counts, sales_by_bin, sales_by_day
from tillcast.schemas import SHOP_KEY

# Input and output sequence lengths: ten-minute bins for the intraday network, trading days for the daily one.
INTRADAY_INPUTS, INTRADAY_OUTPUTS = 12, 3
DAILY_INPUTS, DAILY_OUTPUTS = 30, 1

INTRADAY_SAMPLE_KEY = ("shop_id", "first_bin")
DAILY_SAMPLE_KEY = ("shop_id", "first_date")


def build_sliding_window_samples(
    counts: DataFrame,
    period: str,
    input_len: int,
    output_len: int,
    drop_last: bool = False,
) -> DataFrame:
    """Build one sample per shop and starting ``period``, including the periods of its first and last target.

    ``drop_last`` excludes the sample that ends on a shop's latest period, which may be incomplete.
    """
    shop_window = Window.partitionBy("shop_id").orderBy(period)

    def lead(name: str, offset: int) -> Column:
        return F.lead(name, offset).over(shop_window)

    def build_sales_array(offsets: range) -> Column:
        return array(*[lead("sales", offset).cast("float") for offset in offsets])

    sample_len = input_len + output_len
    samples = counts.select(
        "shop_id",
        period,
        (row_number().over(shop_window) - 1).cast("bigint").alias("sample_no"),
        build_sales_array(range(input_len)).alias("x"),
        build_sales_array(range(input_len, sample_len)).alias("y"),
        lead(period, input_len).alias("target_start"),
        lead(period, sample_len - 1).alias("target_end"),
        lead(period, sample_len if drop_last else sample_len - 1)
        .isNotNull()
        .alias("_complete"),
    )
    return samples.filter("_complete").drop("_complete")


def build_samples_from_bins(bins: DataFrame) -> DataFrame:
    """Build samples of 12 ten-minute input totals and 3 targets. Empty bins are absent, so samples can span a night."""
    samples = build_sliding_window_samples(
        bins, "bin_start", INTRADAY_INPUTS, INTRADAY_OUTPUTS, drop_last=True
    )
    return samples.withColumnRenamed("bin_start", "first_bin")


def intraday_samples(fact: DataFrame) -> DataFrame:
    """Aggregate the fact table into ten-minute bins and apply ``build_samples_from_bins``."""
    return build_samples_from_bins(sales_by_bin(fact))


def daily_samples(fact: DataFrame) -> DataFrame:
    """Build samples with 30 daily totals as input and the next daily total as the target."""
    samples = build_sliding_window_samples(
        sales_by_day(fact), "sale_date", DAILY_INPUTS, DAILY_OUTPUTS
    ).drop("target_end")
    return samples.withColumnsRenamed(
        {"sale_date": "first_date", "target_start": "target_date"}
    )


def recent_bins(fact: DataFrame) -> DataFrame:
    """Collect each shop's latest ten-minute totals into ``recent``, the only input its intraday forecast needs."""
    return collect_recent_counts(
        sales_by_bin(fact), SHOP_KEY, "bin_start", INTRADAY_INPUTS
    )


def build_next_bins_inputs(recent_counts: DataFrame) -> DataFrame:
    """Build ``last_bin`` and the model input ``x`` from the output of ``recent_bins``, for shops with enough bins."""
    last_bin = array_max("recent.bin_start").alias("last_bin")
    return _with_input_sequence(recent_counts, INTRADAY_INPUTS).select(
        "shop_id", last_bin, "x"
    )


def build_next_day_inputs(fact: DataFrame) -> DataFrame:
    """Build the model input ``x``, with its date range and total sales, for each shop with enough trading days."""
    return _with_input_sequence(
        collect_recent_counts(sales_by_day(fact), SHOP_KEY, "sale_date", DAILY_INPUTS),
        DAILY_INPUTS,
    ).select(
        "shop_id",
        array_min("recent.sale_date").alias("first_date"),
        array_max("recent.sale_date").alias("last_date"),
        aggregate(
            "recent.sales", lit(0).cast("bigint"), lambda acc, sales: acc + sales
        ).alias("input_sales"),
        "x",
    )


def _with_input_sequence(recent_counts: DataFrame, input_len: int) -> DataFrame:
    return recent_counts.filter(array_size("recent") == input_len).withColumn(
        "x", col("recent.sales").cast("array<float>")
    )
