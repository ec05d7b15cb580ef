"""Jobs that select stations, backfill their hourly weather and maintain the stored weather table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, datediff

from tillcast.errors import raise_if_not_empty
from tillcast.incremental.context import WEATHER, upsert_weather, seed_weather
from tillcast.operators.neighbours import rank_nearest_stations
from tillcast.operators.weather import (
    CHUNK_DAYS,
    audit_responses,
    summarise_chunk_progress,
    find_pending_chunks,
    plan_chunks,
    find_hourly_gaps,
)
from tillcast.session import get_cpu_bound_partition_count, run_concurrently
from tillcast.sources.csv_files import write_csv, write_partitioned_csv
from tillcast.sources.folders import Folder, materialize, resolve_output_folder
from tillcast.sources.replies import (
    DEFAULT_STATION_RANK,
    CHUNK_KEY,
    HTTP_OK,
    choose_stations,
    get_latest_weather_records,
    parse_hourly_responses,
    filter_invalid_responses,
)
from tillcast.sources.store import Store
from tillcast.sources.tables import read_table, read_tables, spread


def station_choice(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Assign a weather station to each shop from the nearby-station API responses.

    Returns one row per shop, with the second station in its latest valid response. ``outcome`` is 'chosen', 'too_few'
    or 'no_reply'; ``strict`` raises on the last two.
    """
    choices = choose_stations(*read_tables(spark, data_dir, "shops", "responses"))
    if strict:
        raise_if_not_empty(
            choices.filter(col("outcome") != "chosen"), "some shops have no station"
        )
    return choices


def nearest_stations(
    spark: SparkSession,
    data_dir: str,
    *,
    count: int = 5,
    chosen: int = DEFAULT_STATION_RANK
) -> DataFrame:
    """Find each shop's nearest weather stations from coordinates alone, without the API.

    Returns up to ``count`` rows per shop, ranked by great-circle distance with no distance limit; ties go to the lower
    ``station_id``. The station at rank ``chosen`` is flagged. Shops and stations without valid coordinates are excluded.
    """
    ranked = rank_nearest_stations(
        *read_tables(spark, data_dir, "shops", "stations"), count
    )
    return ranked.withColumn("is_chosen", col("place") == chosen)


def weather_chunk_plan(
    spark: SparkSession, data_dir: str, *, days: int = CHUNK_DAYS
) -> DataFrame:
    """List the requests needed for a weather backfill, since the API returns at most a month per request.

    Returns one row per station and chunk of ``days`` dates, numbered from 1. Bounds are inclusive and formatted as
    strings for the request. A missing or reversed date range produces no chunks.
    """
    return plan_chunks(read_table(spark, data_dir, "stations"), days).select(
        *CHUNK_KEY,
        col("start_date").cast("string"),
        col("end_date").cast("string"),
        (datediff("end_date", "start_date") + 1).alias("days"),
    )


def weather_backfill(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    strict: bool = False
) -> DataFrame:
    """Flatten the weather API responses into hourly readings.

    Uses the latest response with status 200 and a complete JSON body for each station and chunk. Returns one row per
    record, including duplicates. ``strict`` raises if a requested chunk has no such response.

    Writes ``weather_chunks/`` and the merged ``weather_backfill.csv`` if there are any readings. Invalid responses
    are written to ``quarantine/weather_replies.parquet``.
    """
    out = resolve_output_folder(spark, out_dir, "weather_backfill")
    responses = _parse_and_quarantine(spark, data_dir, out)
    if strict:
        raise_if_not_empty(
            summarise_chunk_progress(responses).filter(~col("is_done")),
            "some chunks have no usable reply",
        )
    records = materialize(get_latest_weather_records(responses))
    if not records.isEmpty():
        by_chunk = records.repartition(
            get_cpu_bound_partition_count(spark), *CHUNK_KEY
        ).sortWithinPartitions(*CHUNK_KEY, "record_no")
        run_concurrently(
            spark,
            lambda: write_partitioned_csv(by_chunk, out / "weather_chunks", CHUNK_KEY),
            lambda: write_csv(records, out / "weather_backfill.csv"),
        )
    return records


def weather_backfill_resume(
    spark: SparkSession, data_dir: str, *, days: int = CHUNK_DAYS
) -> DataFrame:
    """List the pending requests, so an interrupted backfill can resume without refetching completed chunks.

    Returns one row per planned chunk without a valid response, with its ``attempts`` so far and ``last_status``. A
    valid response with no records also completes its chunk.
    """
    stations, responses = read_tables(spark, data_dir, "stations", "responses")
    return find_pending_chunks(
        plan_chunks(stations, days), parse_hourly_responses(responses)
    )


def response_audit(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Audit the weather API responses.

    Returns one row per hourly response, with its ``attempt`` number for the chunk, its number of ``records`` and an
    ``outcome`` of 'failed', 'malformed', 'empty' or 'ok'. ``strict`` raises on any non-200 status and reports the body.
    """
    responses = parse_hourly_responses(spread(read_table(spark, data_dir, "responses")))
    if strict:
        failed = responses.filter(col("status_code") != HTTP_OK).select(
            "response_id", "status_code", "body"
        )
        raise_if_not_empty(failed, "the weather service refused some requests")
    return audit_responses(responses)


def weather_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert new and revised readings into the stored weather table.

    The table in ``stored_weather/`` is seeded from ``weather_hourly``. Fetched rows replace stored rows with the same
    station and exact timestamp, even where the new values are null. Exact duplicates are removed, but distinct readings
    that share a timestamp are kept, for example when daylight saving time ends.

    Returns the full table, with an ``origin`` of 'kept', 'updated' or 'inserted'. Invalid responses are quarantined.
    """
    out = resolve_output_folder(spark, out_dir, "weather_upsert")
    store = Store(out / "stored_weather", [WEATHER])
    if not store.loads:
        seed_weather(store, read_table(spark, data_dir, "weather_hourly"))
    upsert_weather(
        store, get_latest_weather_records(_parse_and_quarantine(spark, data_dir, out))
    )
    return store.read(WEATHER)


def weather_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in the stored weather, since sales within them are excluded from intraday training.

    Returns one row per station and run of consecutive hours without a reading. Every date is treated as 24 hours long,
    so the hour skipped when daylight saving time starts is reported as a gap.
    """
    return find_hourly_gaps(read_table(spark, data_dir, "weather_hourly"))


def _parse_and_quarantine(spark: SparkSession, data_dir: str, out: Folder) -> DataFrame:
    """Parse and materialize all hourly responses, and write the failed and malformed ones to quarantine."""
    responses = materialize(
        parse_hourly_responses(spread(read_table(spark, data_dir, "responses")))
    )
    (out / "quarantine/weather_replies.parquet").write_parquet(
        filter_invalid_responses(responses)
    )
    return responses
