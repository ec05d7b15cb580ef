"""Convert forecasts into quantities to bake."""

import operator
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, greatest, lit

from tillcast.operators.series import Series
from tillcast.sources.folders import materialize


def compute_safety_margins(scored: DataFrame, service_level: float) -> DataFrame:
    """Compute each item's smallest ``margin`` over forecast that meets demand on a ``service_level`` fraction of days.

    The quantile is exact. Shortfalls are ranked in blocks, so a high-volume item is never collected into one task.
    """
    if not 0 < service_level <= 1:
        raise ValueError(
            f"service_level must be above 0 and at most 1, not {service_level}"
        )
    shortfall = (col("sales") - col("prediction")).alias("margin")
    day_counts = materialize(
        scored.groupBy("item_id", shortfall).agg(count("*").alias("days"))
    )
    series = Series(["item_id"], ["margin"]).cut_to_fit(day_counts)
    cumulative_days = series.with_running(
        day_counts, "covered", col("days"), F.sum, operator.add
    )
    required_days = day_counts.groupBy("item_id").agg(
        (F.sum("days") * Decimal(str(service_level))).alias("needed")
    )
    sufficient_margins = cumulative_days.join(required_days, "item_id").filter(
        col("covered") >= col("needed")
    )
    return sufficient_margins.groupBy("item_id").agg(F.min("margin").alias("margin"))


def build_bake_plan(forecasts: DataFrame, margins: DataFrame) -> DataFrame:
    """Add each item's ``margin`` (0 if missing) and the whole ``units`` needed to cover forecast plus margin."""
    # Round before taking the ceiling so that floating-point error cannot add an extra unit.
    units = greatest(ceil(F.round(col("prediction") + col("margin"), 6)), lit(0))
    with_margin = forecasts.join(margins, "item_id", "left").fillna({"margin": 0.0})
    return with_margin.select(*forecasts.columns, "margin", units.alias("units"))
