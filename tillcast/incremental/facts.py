"""Restatement of the stored fact table after weather or holiday revisions.

All sales lines for a shop and hour share the same weather readings and holiday flag. This *context* is stored in its
own table, so a restatement compares hours rather than lines, and reads and writes only the lines in changed hours.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_size,
    col,
    collect_list,
    inline,
    lit,
    sort_array,
    struct,
    to_date,
)
from pyspark.sql.types import ArrayType

from tillcast.functions.clock import hour_start
from tillcast.operators.enrichment import ZERO_WHEN_MISSING, join_hourly_weather
from tillcast.operators.holidays import flag_holidays
from tillcast.operators.weather import STATION_HOUR_KEY
from tillcast.schemas import (
    BIGINT,
    BOOLEAN,
    DOUBLE,
    FACT_MEASURES,
    INT,
    SALES_FACT,
    WALL_CLOCK,
    extend_schema,
    struct_of,
)
from tillcast.sources.store import Store, Table

_SHOP_HOUR_KEY = ["shop_id", "sale_hour"]
_READINGS_TYPE = ArrayType(struct_of(**dict.fromkeys(FACT_MEASURES, DOUBLE)))
_CHANGE_FIELDS = {
    "previous_rows": BIGINT,
    "weather_changed": BOOLEAN,
    "holiday_changed": BOOLEAN,
}

STORED_FACT = Table(
    "sales_fact",
    extend_schema(SALES_FACT, **_CHANGE_FIELDS, sale_hour=WALL_CLOCK),
    key=[*_SHOP_HOUR_KEY, "line_no"],
    time="sale_hour",
    bucket_by="shop_id",
    scattered=True,
)
HOUR_CONTEXT = Table(
    "hour_context",
    struct_of(
        shop_id=BIGINT, sale_hour=WALL_CLOCK, readings=_READINGS_TYPE, is_holiday=INT
    ),
    key=_SHOP_HOUR_KEY,
)
FACT_TABLES = (STORED_FACT, HOUR_CONTEXT)


def seed_fact(
    store: Store,
    fact: DataFrame,
    shops: DataFrame,
    weather: DataFrame,
    holidays: DataFrame,
) -> None:
    """Initialize the store from a fact table and the tables used to enrich it."""
    null_change_columns = {
        name: lit(None).cast(data_type) for name, data_type in _CHANGE_FIELDS.items()
    }
    rows = fact.withColumns(
        {"sale_hour": hour_start("date_time"), **null_change_columns}
    )
    stored = store.write(STORED_FACT, rows, in_bulk=True)
    store.write(
        HOUR_CONTEXT,
        _join_hour_context(
            stored.select(_SHOP_HOUR_KEY).distinct(), shops, weather, holidays
        ),
    )
    store.commit()


def restate_fact(
    store: Store, shops: DataFrame, weather: DataFrame, holidays: DataFrame
) -> None:
    """Rewrite the rows of every sales line whose enrichment has changed. No load is written if nothing changed."""
    previous = store.read(HOUR_CONTEXT).toDF(
        *_SHOP_HOUR_KEY, "_readings", "_is_holiday"
    )
    joined = _join_hour_context(previous, shops, weather, holidays)
    change_columns = {
        "previous_rows": array_size("_readings").cast("bigint"),
        "weather_changed": col("readings") != col("_readings"),
        "holiday_changed": col("is_holiday") != col("_is_holiday"),
    }
    changed = store.stage(
        "changed_hours",
        joined.withColumns(change_columns).filter("weather_changed OR holiday_changed"),
    )
    if changed.isEmpty():
        return
    lines = store.read(STORED_FACT, matching=changed.select(_SHOP_HOUR_KEY)).drop(
        *FACT_MEASURES, "is_holiday", *_CHANGE_FIELDS
    )
    store.write(
        STORED_FACT,
        lines.distinct().join(changed, _SHOP_HOUR_KEY).select("*", inline("readings")),
    )
    store.write(HOUR_CONTEXT, changed)
    store.commit()


def read_restated_rows(store: Store) -> DataFrame:
    """Return the rows from the latest restatement, with their change flags and each line's previous row count."""
    return (
        store.last_changes(STORED_FACT)
        .filter(col("previous_rows").isNotNull())
        .drop("sale_hour")
    )


def _join_hour_context(
    shop_hours: DataFrame, shops: DataFrame, weather: DataFrame, holidays: DataFrame
) -> DataFrame:
    """Add weather readings and the holiday flag to each shop-hour. The aggregation reuses the join's partitioning."""
    with_weather = join_hourly_weather(
        shop_hours.withColumn("date_time", col("sale_hour")), shops, weather
    )
    readings = sort_array(collect_list(struct(*FACT_MEASURES))).alias("readings")
    grouped = with_weather.fillna(ZERO_WHEN_MISSING).groupBy(
        *STATION_HOUR_KEY, *shop_hours.columns
    )
    hourly_readings = grouped.agg(readings).select(*shop_hours.columns, "readings")
    return flag_holidays(hourly_readings, holidays, to_date("sale_hour"))
