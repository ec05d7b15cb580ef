"""Parse raw responses from the station, weather and holiday APIs using explicit schemas."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    desc,
    get,
    lit,
    nullif,
    posexplode,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from tillcast.functions.clock import parse_iso
from tillcast.functions.text import parse_json_object
from tillcast.functions.values import nan_to_null_columns
from tillcast.operators.rows import last_row_per_key, with_column_once
from tillcast.schemas import BOOLEAN, DOUBLE, STRING, WEATHER_MEASURES, struct_of

HTTP_OK = 200
RESPONSE_ORDER_COLUMNS = ("fetched_at", "response_id")
CHUNK_KEY = ("station_id", "chunk_no")

# Use the second nearby station, not the first.
DEFAULT_STATION_RANK = 2

# Field names that the weather API uses for the measures.
_MEASURE_KEYS = tuple("temp" if name == "temp_c" else name for name in WEATHER_MEASURES)

NEARBY_BODY_SCHEMA = struct_of(data=ArrayType(struct_of(id=STRING)))
HOURLY_BODY_SCHEMA = struct_of(
    data=ArrayType(struct_of(time=STRING, **dict.fromkeys(_MEASURE_KEYS, DOUBLE)))
)
CALENDAR_DIVISION_SCHEMA = struct_of(
    events=ArrayType(
        struct_of(title=STRING, date=STRING, notes=STRING, bunting=BOOLEAN)
    )
)


def parse_responses(
    responses: DataFrame, endpoint: str, schema: StructType
) -> DataFrame:
    """Parse an endpoint's responses into ``document``, setting ``fault`` to 'failed' or 'malformed' on invalid ones.

    Only invalid responses retain their raw ``body``.
    """
    succeeded = col("status_code") == HTTP_OK
    endpoint_responses = responses.filter(col("endpoint") == endpoint)
    endpoint_responses = with_column_once(
        endpoint_responses,
        "document",
        when(succeeded, parse_json_object(col("body"), schema)),
    )
    is_invalid = col("document").isNull()
    return endpoint_responses.withColumns(
        {
            "fault": when(~succeeded, "failed").when(is_invalid, "malformed"),
            "body": when(is_invalid, col("body")),
        }
    )


def parse_hourly_responses(responses: DataFrame) -> DataFrame:
    """Parse the responses from the hourly weather endpoint."""
    return parse_responses(responses, "hourly", HOURLY_BODY_SCHEMA)


def filter_valid_responses(responses: DataFrame) -> DataFrame:
    """Return the parsed responses with status 200 whose body is a complete JSON object."""
    return responses.filter(col("fault").isNull()).drop("fault", "body")


def filter_invalid_responses(responses: DataFrame) -> DataFrame:
    """Return the failed and malformed parsed responses, with their raw columns and ``fault``."""
    return responses.filter(col("fault").isNotNull()).drop("document")


def entry_count() -> Column:
    """Return the length of a document's ``data`` array, or 0 if it is missing."""
    return coalesce(array_size("document.data"), lit(0))


def explode_weather_records(responses: DataFrame) -> DataFrame:
    """Explode each valid hourly response into one row per entry, with a 1-based ``record_no``."""
    entries = responses.select(
        *CHUNK_KEY,
        *RESPONSE_ORDER_COLUMNS,
        posexplode("document.data").alias("_index", "entry"),
    )
    return entries.select(
        *CHUNK_KEY,
        *RESPONSE_ORDER_COLUMNS,
        (col("_index") + 1).alias("record_no"),
        parse_iso(col("entry.time")).alias("obs_time"),
        *[
            col("entry")[key].alias(name)
            for key, name in zip(_MEASURE_KEYS, WEATHER_MEASURES, strict=True)
        ],
    ).withColumns(nan_to_null_columns(WEATHER_MEASURES))


def get_latest_weather_records(responses: DataFrame) -> DataFrame:
    """Return the records from the latest valid hourly response for each station and chunk."""
    latest = last_row_per_key(
        filter_valid_responses(responses).dropna(subset=CHUNK_KEY),
        CHUNK_KEY,
        RESPONSE_ORDER_COLUMNS,
    )
    return explode_weather_records(latest).drop(*RESPONSE_ORDER_COLUMNS)


def choose_stations(
    shops: DataFrame, responses: DataFrame, rank: int = DEFAULT_STATION_RANK
) -> DataFrame:
    """Select the station at the 1-based ``rank`` in each shop's latest valid nearby-station response."""
    latest = last_row_per_key(
        filter_valid_responses(
            parse_responses(responses, "nearby", NEARBY_BODY_SCHEMA)
        ),
        ["shop_id"],
        RESPONSE_ORDER_COLUMNS,
    )
    choices = latest.select(
        "shop_id",
        "response_id",
        entry_count().alias("candidates"),
        get("document.data", rank - 1)["id"].alias("station_id"),
    )
    candidate_count = col("candidates")
    outcome = (
        when(candidate_count.isNull(), "no_reply")
        .when(candidate_count < rank, "too_few")
        .otherwise("chosen")
    )
    return (
        shops.select("shop_id")
        .join(choices, "shop_id", "left")
        .withColumn("outcome", outcome)
    )


def extract_published_holidays(responses: DataFrame, division: str) -> DataFrame:
    """Extract a division's events from the latest valid calendar response, with a 1-based ``event_no``."""
    calendars = filter_valid_responses(
        parse_responses(
            responses, "calendar", struct_of(**{division: CALENDAR_DIVISION_SCHEMA})
        )
    )
    latest = calendars.orderBy(*[desc(name) for name in RESPONSE_ORDER_COLUMNS]).limit(
        1
    )
    events = latest.select(
        posexplode(col("document")[division]["events"]).alias("_index", "event")
    )
    return events.select(
        (col("_index") + 1).alias("event_no"),
        "event.title",
        col("event.date").try_cast("date").alias("holiday_date"),
        nullif("event.notes", lit("")).alias("notes"),
        "event.bunting",
    )
