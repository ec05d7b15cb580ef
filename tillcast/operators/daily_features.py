"""Training tables and forecast rows for the daily (strategic) horizon.

Sales are aggregated by day first. A series then has one row per date regardless of sales volume, so a plain window
partitioned by shop and item is safe.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    date_add,
    datediff,
    element_at,
    explode,
    lead,
    lit,
    sequence,
    to_date,
    when,
)

from tillcast.functions.clock import calendar_features
from tillcast.functions.values import row_mean, nan_to_null
from tillcast.operators.counts import (
    filter_item_sales,
    collect_recent_counts,
    sales_by_item_day,
    filter_timestamped_sales,
)
from tillcast.operators.series import Series
from tillcast.operators.splits import split_by_date
from tillcast.operators.windows import add_history_features
from tillcast.schemas import (
    BIGINT,
    DATE,
    DOUBLE,
    INT,
    SHOP_ITEM_KEY,
    extend_schema,
    struct_of,
)
from tillcast.sources.folders import materialize

# Lag offsets and rolling-mean window sizes, measured in days with sales.
LAGS, MEANS = (1, 2, 3, 7), (3, 7)
WARM_UP_DAYS = max(*LAGS, *MEANS)

# A series is forecast once it has a week of rows beyond its warm-up period.
MIN_HISTORY_DAYS = 2 * WARM_UP_DAYS

HISTORY_FEATURES = (*[f"lag_{k}" for k in LAGS], *[f"roll_mean_{n}" for n in MEANS])
CALENDAR_FEATURES = ("weekday", "day", "month")
DAILY_FEATURES = (*HISTORY_FEATURES, *CALENDAR_FEATURES)
DAY_CONTEXT_COLUMNS = ("max_temp", "max_prcp", "is_holiday")
SERIES_DAY_KEY = (*SHOP_ITEM_KEY, "sale_date")

DAILY_COUNT_SCHEMA = struct_of(
    shop_id=BIGINT, item_id=BIGINT, sale_date=DATE, sales=BIGINT
)
DAILY_FEATURE_SCHEMA = extend_schema(
    DAILY_COUNT_SCHEMA,
    **dict.fromkeys(HISTORY_FEATURES, DOUBLE),
    **dict.fromkeys(CALENDAR_FEATURES, INT),
)


def add_daily_features(daily_sales: DataFrame) -> DataFrame:
    """Add lags, rolling means and calendar features, and drop each series' warm-up rows."""
    history = add_history_features(
        daily_sales, Series(SHOP_ITEM_KEY, ["sale_date"]), LAGS, MEANS
    )
    return history.dropna().withColumns(calendar_features("sale_date"))


def build_daily_training_table(fact: DataFrame) -> DataFrame:
    """Build the daily training table with a 'train' or 'test' ``split``. Features are materialized for cheap reuse."""
    return split_by_date(
        materialize(add_daily_features(sales_by_item_day(fact))), "sale_date"
    )


def zero_fill_daily_sales(fact: DataFrame) -> DataFrame:
    """Return daily item sales with missing dates zero-filled, from a series' first sale to its shop's last sale."""
    shop_ends = (
        filter_item_sales(fact)
        .groupBy("shop_id")
        .agg(date_add(to_date(F.max("date_time")), 1).alias("_end"))
    )
    next_sale_date = lead("sale_date").over(
        Window.partitionBy(*SHOP_ITEM_KEY).orderBy("sale_date")
    )
    date_ranges = (
        sales_by_item_day(fact)
        .withColumn("_next", next_sale_date)
        .join(shop_ends, "shop_id")
    )
    days_since_sale = sequence(
        lit(0), datediff(coalesce("_next", "_end"), "sale_date") - 1
    )
    return date_ranges.withColumn("_since", explode(days_since_sale)).select(
        *SHOP_ITEM_KEY,
        date_add("sale_date", "_since").alias("sale_date"),
        when(col("_since") == 0, col("sales")).otherwise(0).alias("sales"),
    )


def add_day_context(features: DataFrame, fact: DataFrame) -> DataFrame:
    """Add the maximum temperature, precipitation and holiday flag per shop and day, dropping rows that lack any."""
    context = (
        filter_timestamped_sales(fact)
        .groupBy("shop_id", to_date("date_time").alias("sale_date"))
        .agg(
            F.max(nan_to_null("temp_c")).alias("max_temp"),
            F.max(nan_to_null("prcp")).alias("max_prcp"),
            F.max("is_holiday").alias("is_holiday"),
        )
    )
    return features.join(context.dropna(), ["shop_id", "sale_date"])


def collect_recent_item_days(daily_sales: DataFrame) -> DataFrame:
    """Collect each series' ``recent`` daily counts, which are the only history its forecasts need."""
    return collect_recent_counts(
        daily_sales, SHOP_ITEM_KEY, "sale_date", MIN_HISTORY_DAYS
    )


def filter_forecastable_series(recent_days: DataFrame) -> DataFrame:
    """Keep the series from ``collect_recent_item_days`` that have enough history, and add their ``last_date``."""
    forecastable = recent_days.filter(array_size("recent") == MIN_HISTORY_DAYS)
    return forecastable.withColumn("last_date", element_at("recent", -1)["sale_date"])


def build_next_day_rows(recent_days: DataFrame) -> DataFrame:
    """Build the feature row for the day after each series' own last sale.

    Unlike in training, the ``roll_mean_n`` columns used for forecasting exclude the latest day, so the longer window
    has only six values. The ``aligned_mean_n`` columns match the training definition.
    """

    def lagged_sales(lag: int) -> Column:
        return element_at("recent", -lag)["sales"].cast("double")

    def mean_of_lags(min_lag: int, max_lag: int) -> Column:
        return row_mean([lagged_sales(lag) for lag in range(min_lag, max_lag + 1)])

    forecast_date = date_add("last_date", 1)
    columns = {
        "forecast_date": forecast_date,
        **{f"lag_{k}": lagged_sales(k) for k in LAGS},
        **{f"roll_mean_{n}": mean_of_lags(2, min(n + 1, WARM_UP_DAYS)) for n in MEANS},
        **calendar_features(forecast_date),
        **{f"aligned_mean_{n}": mean_of_lags(1, n) for n in MEANS},
    }
    return (
        filter_forecastable_series(recent_days)
        .withColumns(columns)
        .select(*recent_days.drop("recent").columns, *columns)
    )


def build_next_day_table(fact: DataFrame) -> DataFrame:
    """Build next-day feature rows directly from the fact table. See ``build_next_day_rows``."""
    return build_next_day_rows(collect_recent_item_days(sales_by_item_day(fact)))
