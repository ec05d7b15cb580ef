"""Forecasts per shop and item from a daily tree model."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, col, date_add, lit, posexplode, when

from tillcast.functions.clock import calendar_features
from tillcast.models.kernels.arrays import to_lists, to_matrix
from tillcast.models.tree_model import TreeModel
from tillcast.operators.daily_features import (
    CALENDAR_FEATURES,
    DAILY_FEATURES,
    MIN_HISTORY_DAYS,
    LAGS,
    MEANS,
    build_next_day_table,
    filter_forecastable_series,
)
from tillcast.schemas import SHOP_ITEM_KEY


def next_day_prediction(model: TreeModel, aligned: bool = False) -> Column:
    """Score rows from ``build_next_day_rows``. If ``aligned``, use the rolling means as defined in training."""
    return model.prediction(
        **{f"roll_mean_{n}": f"aligned_mean_{n}" for n in MEANS if aligned}
    )


def forecast_next_day(
    fact: DataFrame, model: TreeModel, aligned: bool = False
) -> DataFrame:
    """Forecast the day after each series' last sale. ``prediction`` is null if the model has no trees."""
    prediction = when(lit(bool(model.trees)), next_day_prediction(model, aligned))
    return (
        build_next_day_table(fact)
        .withColumns(
            {"last_sales": col("lag_1").cast("bigint"), "prediction": prediction}
        )
        .select(*SHOP_ITEM_KEY, "forecast_date", "last_sales", "prediction")
    )


def forecast_days_ahead(
    recent_days: DataFrame, model: TreeModel, horizon: int
) -> DataFrame:
    """Forecast each series recursively for ``horizon`` days, feeding each prediction back as that day's sales.

    Series are independent, so the full horizon is computed in one pass with no shuffle between steps.
    """
    tree_index = TreeModel(DAILY_FEATURES, model.trees).index

    def forecast_recursively(sales: pa.Array, calendar: pa.Array) -> pa.Array:
        series = to_matrix(sales, MIN_HISTORY_DAYS).astype(float)
        for date_features in np.hsplit(
            to_matrix(calendar, horizon * len(CALENDAR_FEATURES)), horizon
        ):
            sales_features = [
                *[series[:, -k] for k in LAGS],
                *[series[:, -n:].mean(axis=1) for n in MEANS],
            ]
            series = np.column_stack(
                [
                    series,
                    tree_index.predict(
                        np.column_stack([*sales_features, date_features])
                    ),
                ]
            )
        return to_lists(series[:, -horizon:])

    dates = [date_add("last_date", offset) for offset in range(1, horizon + 1)]
    calendar = array(
        *[feature for date in dates for feature in calendar_features(date).values()]
    )
    predictions = arrow_udf(forecast_recursively, "array<double>")(
        "recent.sales", calendar
    )
    days_ahead = col("_index") + 1
    return (
        filter_forecastable_series(recent_days)
        .select(
            *SHOP_ITEM_KEY,
            "last_date",
            posexplode(predictions).alias("_index", "prediction"),
        )
        .withColumns(
            {
                "days_ahead": days_ahead,
                "forecast_date": date_add("last_date", days_ahead),
            }
        )
        .select(*SHOP_ITEM_KEY, "days_ahead", "forecast_date", "prediction")
    )
