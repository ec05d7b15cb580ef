"""Error analysis and feature importance for a trained daily tree model, without retraining."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    date_sub,
    explode,
    lit,
    when,
)

from tillcast.functions.metrics import mean_absolute_error
from tillcast.models.daily_forecasts import forecast_days_ahead
from tillcast.models.tree_model import TreeModel
from tillcast.operators.daily_features import SERIES_DAY_KEY, collect_recent_item_days


def item_errors(scored: DataFrame) -> DataFrame:
    """Compute each item's ``bias`` (positive when over-forecasting), its MAE and the MAE of a weekly-mean baseline."""
    return scored.groupBy("item_id").agg(
        count("*").alias("test_rows"),
        F.sum("sales").alias("sales"),
        avg(col("prediction") - col("sales")).alias("bias"),
        mean_absolute_error("sales", "prediction").alias("mae"),
        mean_absolute_error("sales", "roll_mean_7").alias("weekly_mean_mae"),
    )


def horizon_errors(
    daily_sales: DataFrame, model: TreeModel, horizon_days: int
) -> DataFrame:
    """Backtest on a holdout of the last ``horizon_days`` dates, and report the errors by ``days_ahead``.

    A date without a sale counts as 0. ``daily_sales`` is read several times, so materialize it first.
    """
    cutoff_date = daily_sales.agg(date_sub(F.max("sale_date"), horizon_days)).scalar()
    is_holdout = col("sale_date") > cutoff_date
    forecasts = forecast_days_ahead(
        collect_recent_item_days(daily_sales.filter(~is_holdout)), model, horizon_days
    )
    with_actuals = (
        forecasts.withColumnRenamed("forecast_date", "sale_date")
        .filter(is_holdout)
        .join(daily_sales.filter(is_holdout), list(SERIES_DAY_KEY), "left")
        .fillna({"sales": 0})
    )
    return with_actuals.groupBy("days_ahead").agg(
        count("*").alias("forecasts"),
        count_if(col("sales") == 0).alias("without_sales"),
        avg(col("prediction") - col("sales")).alias("bias"),
        mean_absolute_error("sales", "prediction").alias("mae"),
    )


def compute_feature_importance(holdout: DataFrame, model: TreeModel) -> DataFrame:
    """Ablate each feature by replacing it with its mean, and report the MAE and its increase over the baseline."""
    means = holdout.agg(*[avg(name).alias(name) for name in model.features]).first()
    ablated = {
        name: when(col("feature") == name, means[name]).otherwise(col(name))
        for name in model.features
    }
    ablated_mae = mean_absolute_error("sales", "blind_prediction")
    return (
        holdout.withColumn("prediction", model.prediction())
        .withColumn("feature", explode(lit(list(model.features))))
        .withColumns(ablated)
        .withColumn("blind_prediction", model.prediction())
        .groupBy("feature")
        .agg(
            ablated_mae.alias("mae_without"),
            (ablated_mae - mean_absolute_error("sales", "prediction")).alias(
                "mae_increase"
            ),
        )
    )
