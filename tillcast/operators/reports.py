"""Summaries of the fact table for planning and for choosing what to forecast."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    date_add,
    datediff,
    dense_rank,
    desc,
    explode,
    hour,
    lead,
    lit,
    min_by,
    sequence,
    sqrt,
    stddev_pop,
    struct,
    to_date,
    try_divide,
    weekday,
    when,
    zeroifnull,
)

from tillcast.functions.clock import hour_start, month_start
from tillcast.functions.metrics import mean_absolute_error, mean_squared_error
from tillcast.functions.values import nan_to_null
from tillcast.operators.counts import (
    filter_item_sales,
    sales_by_day,
    filter_timestamped_sales,
    units_sold,
)
from tillcast.operators.holidays import flag_holidays
from tillcast.operators.rows import top_n_per_key
from tillcast.schemas import FACT_MEASURES

# Daily features that also serve as baseline forecasts.
BASELINES = ("lag_1", "lag_7", "roll_mean_3", "roll_mean_7")

# A shop with sales on less than this fraction of a weekday's dates is assumed to be closed on that weekday.
MIN_OPEN_SHARE = 0.5


def compute_weather_correlations(fact: DataFrame) -> DataFrame:
    """Compute the Pearson correlation between hourly sales and each weather measure's hourly maximum, per shop."""
    hourly = (
        filter_timestamped_sales(fact)
        .groupBy("shop_id", hour_start("date_time"))
        .agg(
            units_sold(),
            *[F.max(nan_to_null(measure)).alias(measure) for measure in FACT_MEASURES]
        )
    )
    unpivoted = hourly.unpivot(
        ["shop_id", "sales"], list(FACT_MEASURES), "measure", "value"
    )
    value = col("value")
    sales = when(value.isNotNull(), col("sales"))
    both_vary = (F.min(value) < F.max(value)) & (F.min(sales) < F.max(sales))
    # In ANSI mode, F.corr raises an error if either column is constant.
    pearson = try_divide(covar_pop(value, sales), stddev_pop(value) * stddev_pop(sales))
    return unpivoted.groupBy("shop_id", "measure").agg(
        count(value).alias("hours"), when(both_vary, pearson).alias("correlation")
    )


def compute_weekly_profile(fact: DataFrame) -> DataFrame:
    """Compute total, mean and peak sales per shop, weekday and hour. The mean is over that weekday's trading days."""
    hourly_groups = filter_timestamped_sales(fact).groupBy(
        "shop_id",
        to_date("date_time").alias("sale_date"),
        hour("date_time").alias("hour"),
    )
    weekday_window = Window.partitionBy("shop_id", "weekday")
    return (
        hourly_groups.agg(units_sold())
        .withColumn("weekday", weekday("sale_date"))
        .withColumn("_day_no", dense_rank().over(weekday_window.orderBy("sale_date")))
        .withColumn("_days", F.max("_day_no").over(weekday_window).cast("bigint"))
        .groupBy("shop_id", "weekday", "hour")
        .agg(
            F.sum("sales").alias("sales"),
            F.max("_days").alias("trading_days"),
            (F.sum("sales") / F.max("_days")).alias("mean_sales"),
            F.max("sales").alias("peak_sales"),
            min_by("sale_date", struct(-col("sales"), "sale_date")).alias("peak_date"),
        )
    )


def find_days_without_sales(fact: DataFrame, holidays: DataFrame) -> DataFrame:
    """Find dates with no sales between each shop's first and last sale, and assign the most likely ``reason``.

    ``open_share`` is the fraction of that weekday's dates on which the shop had sales.
    """
    next_sale_date = lead("sale_date").over(
        Window.partitionBy("shop_id").orderBy("sale_date")
    )
    days_since_sale = sequence(lit(0), zeroifnull(datediff("_next", "sale_date") - 1))
    has_sales = col("_since") == 0
    no_sales_days = (
        sales_by_day(fact)
        .withColumn("_next", next_sale_date)
        .withColumn("_since", explode(days_since_sale))
        .withColumn("silent_date", date_add("sale_date", "_since"))
        .withColumn("weekday", weekday("silent_date"))
        .withColumn(
            "open_share",
            avg(has_sales.cast("int")).over(Window.partitionBy("shop_id", "weekday")),
        )
        .filter(~has_sales)
    )
    reason = (
        when(col("open_share") < MIN_OPEN_SHARE, "usually_closed")
        .when(col("is_holiday") == 1, "holiday")
        .otherwise("unexplained")
    )
    flagged = flag_holidays(no_sales_days, holidays, col("silent_date"), "date")
    return flagged.select(
        "shop_id", "silent_date", "weekday", "open_share", reason.alias("reason")
    )


def rank_monthly_best_sellers(fact: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` best-selling items per shop and month, with their ``share`` of the shop's monthly sales."""
    group_keys = ["shop_id", "month_start"]
    item_sales = filter_item_sales(fact).withColumn(
        "month_start", month_start("date_time")
    )
    monthly_sales = item_sales.groupBy(*group_keys, "item_id").agg(units_sold())
    totals = monthly_sales.groupBy(group_keys).agg(F.sum("sales").alias("_total"))
    top_items = top_n_per_key(
        monthly_sales, group_keys, [desc("sales"), "item_id"], top_n
    )
    return (
        top_items.join(totals, group_keys)
        .withColumn("share", col("sales") / col("_total"))
        .drop("_total")
    )


def compute_baseline_errors(test_df: DataFrame) -> DataFrame:
    """Compute MAE, MSE and RMSE for each baseline, per shop and overall. Overall rows have a null ``shop_id``."""
    forecasts = test_df.unpivot(
        ["shop_id", "sales"], list(BASELINES), "baseline", "prediction"
    )
    errors = forecasts.groupingSets(
        [["baseline", "shop_id"], ["baseline"]], "baseline", "shop_id"
    ).agg(
        count("*").alias("test_rows"),
        mean_absolute_error("sales", "prediction").alias("mae"),
        mean_squared_error("sales", "prediction").alias("mse"),
    )
    return errors.withColumn("rmse", sqrt("mse"))
