"""Incremental loads for the weather and holiday calendar tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, nullif, year

from tillcast.functions.values import nan_to_null_columns
from tillcast.schemas import (
    HOLIDAYS,
    INT,
    STRING,
    WEATHER_HOURLY,
    WEATHER_MEASURES,
    extend_schema,
)
from tillcast.sources.store import Store, Table

WEATHER = Table(
    "weather",
    extend_schema(WEATHER_HOURLY, origin=STRING),
    key=["station_id", "obs_time"],
    time="obs_time",
)
CALENDAR = Table(
    "calendar", extend_schema(HOLIDAYS, origin=STRING, year=INT), key=["year"]
)


def seed_weather(store: Store, weather: DataFrame) -> None:
    """Initialize the stored weather from an existing table."""
    store.write(
        WEATHER, _deduplicate_readings(weather).withColumn("origin", lit("kept"))
    )
    store.commit()


def upsert_weather(store: Store, updates: DataFrame) -> None:
    """Upsert readings by station and exact observation time, fully replacing all stored rows with the same key."""
    updates = store.stage("fetched", _deduplicate_readings(updates))
    existing_keys = (
        store.read(WEATHER, matching=updates.select(WEATHER.key))
        .select(WEATHER.key)
        .distinct()
    )
    with_origin = updates.join(
        existing_keys.withColumn("origin", lit("updated")), WEATHER.key, "left"
    )
    store.write(WEATHER, with_origin.fillna({"origin": "inserted"}))
    store.commit()


def upsert_calendar(store: Store, holidays: DataFrame, origin: str) -> None:
    """Overwrite each year in ``holidays`` so cancelled or moved holidays leave no stale rows. Null dates are ignored."""
    dated = holidays.select(*HOLIDAYS.names).filter(col("holiday_date").isNotNull())
    deduplicated = dated.withColumn("notes", nullif("notes", lit(""))).distinct()
    store.write(
        CALENDAR,
        deduplicated.withColumns({"origin": lit(origin), "year": year("holiday_date")}),
    )
    store.commit()


def _deduplicate_readings(weather: DataFrame) -> DataFrame:
    timestamped = weather.select(*WEATHER_HOURLY.names).filter(
        col("obs_time").isNotNull()
    )
    return timestamped.withColumns(nan_to_null_columns(WEATHER_MEASURES)).distinct()
