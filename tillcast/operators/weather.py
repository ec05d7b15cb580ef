"""Hourly weather: backfill planning and auditing, and summaries of stored readings."""

import operator

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    date_add,
    datediff,
    floor,
    lag,
    least,
    lit,
    max_by,
    posexplode,
    sequence,
    struct,
    timestamp_add,
    to_date,
    when,
)

from tillcast.functions.clock import hour_start, minutes_between
from tillcast.functions.values import nan_to_null_columns
from tillcast.operators.series import Series
from tillcast.schemas import WEATHER_MEASURES
from tillcast.sources.folders import materialize
from tillcast.sources.replies import CHUNK_KEY, RESPONSE_ORDER_COLUMNS, entry_count

# Maximum date range that the weather API returns per request.
CHUNK_DAYS = 30

STATION_HOUR_KEY = ["station_id", "hour_start"]


def plan_chunks(stations: DataFrame, chunk_days: int = CHUNK_DAYS) -> DataFrame:
    """Split each station's inclusive date range into chunks numbered from 1, skipping null and reversed ranges."""
    start_offsets = sequence(
        lit(0), datediff("fetch_to", "fetch_from"), lit(chunk_days)
    )
    valid_ranges = stations.filter(col("fetch_from") <= col("fetch_to"))
    start = date_add("fetch_from", "_offset")
    return valid_ranges.select(
        "*", posexplode(start_offsets).alias("_index", "_offset")
    ).select(
        "station_id",
        (col("_index") + 1).alias("chunk_no"),
        start.alias("start_date"),
        least(date_add(start, chunk_days - 1), "fetch_to").alias("end_date"),
    )


def summarise_chunk_progress(responses: DataFrame) -> DataFrame:
    """Return each requested chunk's ``attempts``, its ``last_status`` and whether any response was valid."""
    return (
        responses.dropna(subset=CHUNK_KEY)
        .groupBy(*CHUNK_KEY)
        .agg(
            count("*").alias("attempts"),
            max_by("status_code", struct(*RESPONSE_ORDER_COLUMNS)).alias("last_status"),
            bool_or(col("fault").isNull()).alias("is_done"),
        )
    )


def find_pending_chunks(chunks: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the planned chunks that have no valid response."""
    progress = chunks.join(
        summarise_chunk_progress(responses), list(CHUNK_KEY), "left"
    ).fillna({"attempts": 0, "is_done": False})
    return progress.filter(~col("is_done")).drop("is_done")


def audit_responses(responses: DataFrame) -> DataFrame:
    """Return each hourly weather response's ``outcome``, record count and ``attempt`` number within its chunk."""
    outcome = coalesce("fault", when(entry_count() == 0, "empty"), lit("ok"))
    classified = materialize(
        responses.select(
            *CHUNK_KEY,
            *RESPONSE_ORDER_COLUMNS,
            "status_code",
            outcome.alias("outcome"),
            entry_count().alias("records")
        )
    )
    attempts = Series(CHUNK_KEY, RESPONSE_ORDER_COLUMNS).cut_to_fit(classified)
    numbered = attempts.with_running(classified, "attempt", lit(1), F.sum, operator.add)
    return numbered.select(
        "response_id",
        *CHUNK_KEY,
        col("attempt").cast("int"),
        "status_code",
        "outcome",
        "records"
    )


def normalise_hourly_readings(weather: DataFrame) -> DataFrame:
    """Replace NaN measures with null and add ``hour_start``, the observation time truncated to the hour."""
    return weather.withColumns(
        {**nan_to_null_columns(WEATHER_MEASURES), "hour_start": hour_start("obs_time")}
    )


def find_hourly_gaps(weather: DataFrame) -> DataFrame:
    """Find ranges of consecutive missing hours between each station's first and last reading."""
    observed_hours = (
        normalise_hourly_readings(weather).select(STATION_HOUR_KEY).distinct()
    )
    previous_hour = lag("hour_start").over(
        Window.partitionBy("station_id").orderBy("hour_start")
    )
    gaps = observed_hours.withColumn("_previous", previous_hour).select(
        "station_id",
        timestamp_add("HOUR", lit(1), "_previous").alias("gap_start"),
        timestamp_add("HOUR", lit(-1), "hour_start").alias("gap_end"),
        (floor(minutes_between(col("_previous"), col("hour_start")) / 60) - 1).alias(
            "hours"
        ),
    )
    return gaps.filter(col("hours") > 0)


def aggregate_daily_weather(weather: DataFrame) -> DataFrame:
    """Compute min and max temperature and total rain per station and ``obs_date``, counting each hour once."""
    hourly = (
        normalise_hourly_readings(weather)
        .groupBy(STATION_HOUR_KEY)
        .agg(
            F.min("temp_c").alias("min_temp"),
            F.max("temp_c").alias("max_temp"),
            F.max("prcp").alias("rain"),
        )
    )
    return hourly.groupBy("station_id", to_date("hour_start").alias("obs_date")).agg(
        F.min("min_temp").alias("min_temp"),
        F.max("max_temp").alias("max_temp"),
        F.sum("rain").alias("rain"),
    )
