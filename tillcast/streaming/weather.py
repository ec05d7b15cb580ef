"""Streaming job that maintains the latest observation for each weather station."""

from pyspark.sql import DataFrame, SparkSession

from tillcast.operators.rows import last_row_per_key
from tillcast.schemas import (
    BIGINT,
    DOUBLE,
    FACT_MEASURES,
    INT,
    RESPONSES,
    STRING,
    WALL_CLOCK,
    extend_schema,
    struct_of,
)
from tillcast.session import run_concurrently
from tillcast.sources.folders import resolve_output_folder
from tillcast.sources.replies import (
    RESPONSE_ORDER_COLUMNS,
    parse_hourly_responses,
    filter_invalid_responses,
    filter_valid_responses,
    explode_weather_records,
)
from tillcast.sources.store import Store, Table
from tillcast.streaming.runner import CATCH_UP_BATCHES, StreamJob

LATEST_WEATHER = Table(
    "latest_weather",
    struct_of(
        station_id=STRING,
        response_id=BIGINT,
        obs_time=WALL_CLOCK,
        **dict.fromkeys(FACT_MEASURES, DOUBLE),
        fetched_at=WALL_CLOCK,
        record_no=INT,
    ),
    key=["station_id"],
)
QUARANTINED_RESPONSES = Table("quarantine", extend_schema(RESPONSES, fault=STRING))


def _upsert_latest_weather(store: Store, responses: DataFrame) -> None:
    parsed_responses = store.stage("replies", parse_hourly_responses(responses))
    records = explode_weather_records(filter_valid_responses(parsed_responses)).dropna(
        subset=["station_id", "obs_time"]
    )
    run_concurrently(
        responses.sparkSession,
        lambda: store.fold(
            LATEST_WEATHER,
            _get_latest_records(records.select(*LATEST_WEATHER.schema.names)),
            _get_latest_records,
        ),
        lambda: store.write(
            QUARANTINED_RESPONSES, filter_invalid_responses(parsed_responses)
        ),
    )
    store.commit()


def _get_latest_records(records: DataFrame) -> DataFrame:
    return last_row_per_key(
        records, LATEST_WEATHER.key, ["obs_time", *RESPONSE_ORDER_COLUMNS, "record_no"]
    )


WEATHER_STREAM = StreamJob(
    "responses", [LATEST_WEATHER, QUARANTINED_RESPONSES], _upsert_latest_weather
)


def stream_weather_latest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    batches: int = CATCH_UP_BATCHES
) -> DataFrame:
    """Maintain the latest weather observation for each station.

    Returns one row per station: its latest record as is, without filling nulls from older records. Ties are broken by
    the newer response, then the later record. Failed and malformed responses are quarantined.
    """
    store = WEATHER_STREAM.catch_up(
        data_dir,
        resolve_output_folder(spark, out_dir, "stream_weather_latest"),
        batches,
    )
    return store.read(LATEST_WEATHER).drop("fetched_at", "record_no")
