"""Jobs that build the sales fact table and item dictionary, and check the quality of the weather join."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillcast.errors import raise_if_not_empty
from tillcast.incremental.facts import (
    FACT_TABLES,
    restate_fact,
    read_restated_rows,
    seed_fact,
)
from tillcast.operators.dictionary import (
    encode_items,
    extend_dictionary,
    add_item_names,
    find_name_variants,
    number_items,
)
from tillcast.operators.enrichment import (
    LASTING_MEASURES,
    build_fact,
    daily_context,
    join_coverage,
    join_last_known_weather,
    repeated_hours,
)
from tillcast.operators.holidays import HolidayMatch
from tillcast.operators.till_lines import (
    filter_timestamped_lines,
    untimed_lines,
    with_sale_time,
)
from tillcast.plans.holidays import holiday_calendar_merge
from tillcast.plans.weather import weather_upsert
from tillcast.schemas import ITEM_DICTIONARY
from tillcast.session import run_concurrently
from tillcast.sources.csv_files import write_csv
from tillcast.sources.folders import Folder, materialize, resolve_output_folder
from tillcast.sources.store import Store, Table
from tillcast.sources.tables import read_table, read_tables, spread

STORED_ITEMS = Table("items", ITEM_DICTIONARY)


def enrich_sales(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    strict: bool = False,
    holiday_match: HolidayMatch = "month_day",
) -> DataFrame:
    """Build the sales fact table used by all downstream features and models.

    Enriches each till line with its station's hourly weather, a holiday flag, a weekend flag and an item ID. Multiple
    readings in an hour fan out the line; with no reading, rain and snow default to 0 and the other measures are null.

    Writes ``sales_history.csv`` and ``item_dictionary.csv``, so ``out_dir`` can be the ``data_dir`` of downstream jobs.
    Lines without a valid timestamp are quarantined or, with ``strict``, fail the job before it writes.
    """
    out = resolve_output_folder(spark, out_dir, "enrich_sales")
    raw = spread(read_table(spark, data_dir, "till_lines"))
    lookups = read_tables(spark, data_dir, "shops", "weather_hourly", "holidays")
    parsed = materialize(with_sale_time(raw), compact=True)
    if strict:
        raise_if_not_empty(
            untimed_lines(parsed), "some till lines have no valid date_time"
        )
    dictionary, _ = run_concurrently(
        spark,
        lambda: _export_dictionary(number_items(filter_timestamped_lines(parsed)), out),
        lambda: quarantine_invalid_timestamps(parsed, out),
    )
    return write_csv(
        build_fact(
            filter_timestamped_lines(parsed), *lookups, dictionary, holiday_match
        ),
        out / "sales_history.csv",
    )


def sales_fact_restatement(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Restate the stored fact table after a weather revision or a new holiday calendar.

    The table in ``stored_fact/`` is seeded with the same rows as ``enrich_sales``. Responses are merged by
    ``weather_upsert`` and ``holiday_calendar_merge``, and lines whose readings or holiday flag changed are rewritten,
    so the table matches a full rebuild. Invalid lines and responses are quarantined.

    Returns the rows for lines changed by the latest restatement, with ``weather_changed``, ``holiday_changed`` and
    the line's ``previous_rows``. Reprocessing the same responses is idempotent, so an interrupted run is safe to retry.
    """
    out = resolve_output_folder(spark, out_dir, "sales_fact_restatement")
    store = Store(out / "stored_fact", FACT_TABLES)
    raw, shops, *lookups = read_tables(
        spark, data_dir, "till_lines", "shops", "weather_hourly", "holidays"
    )

    def seed_if_empty() -> None:
        if not store.loads:
            parsed = materialize(with_sale_time(spread(raw)), compact=True)
            lines = filter_timestamped_lines(parsed)
            quarantine_invalid_timestamps(parsed, out)
            seed_fact(
                store,
                build_fact(lines, shops, *lookups, number_items(lines)),
                shops,
                *lookups,
            )

    _, weather, holidays = run_concurrently(
        spark,
        seed_if_empty,
        lambda: weather_upsert(spark, data_dir, out.path),
        lambda: holiday_calendar_merge(spark, data_dir, out.path),
    )
    restate_fact(store, shops, weather, holidays)
    return read_restated_rows(store)


def item_dictionary_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the mapping from item name to ID that ``enrich_sales`` uses.

    IDs start at 1 and follow the order of first appearance among lines with a valid timestamp. Names are matched
    exactly, so even a trailing space makes a different item. Writes ``item_dictionary.csv``.
    """
    dictionary = number_items(
        filter_timestamped_lines(read_table(spark, data_dir, "till_lines"))
    )
    _export_dictionary(
        dictionary, resolve_output_folder(spark, out_dir, "item_dictionary_export")
    )
    return dictionary


def item_dictionary_extend(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Assign IDs to new items, preserving the existing IDs that saved models depend on.

    Returns one row per saved or sold item, with ``is_new`` and its line count. New IDs continue from the highest saved
    ID, in order of arrival.

    Appends new items to ``stored_dictionary/``, which is seeded from ``item_dictionary``, and writes the lines with
    item names encoded as IDs to ``encoded_lines.parquet``.
    """
    out = resolve_output_folder(spark, out_dir, "item_dictionary_extend")
    lines = read_table(spark, data_dir, "till_lines")
    store = Store(out / "stored_dictionary", [STORED_ITEMS])
    if not store.loads:
        store.write(STORED_ITEMS, read_table(spark, data_dir, "item_dictionary"))
        store.commit()
    extended = extend_dictionary(store.read(STORED_ITEMS), lines)
    store.write(STORED_ITEMS, extended.filter("is_new"))
    store.commit()
    (out / "encoded_lines.parquet").write_parquet(
        encode_items(lines, store.read(STORED_ITEMS))
    )
    return extended


def item_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products whose sales, and therefore forecasts, are split across name variants.

    Returns one row per raw name that matches another after trimming spaces and normalising case and Unicode form: its
    line count, the canonical ``usual_name`` to correct it to on the tills, and the line count across all variants.
    """
    return find_name_variants(read_table(spark, data_dir, "till_lines"))


def fact_csv_round_trip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the fact table and item dictionary losslessly for tools that require CSV.

    Writes ``sales_history.csv`` and ``item_dictionary.csv``, then reads them back and returns the fact rows with their
    item names. The read fails if a row does not match its schema.
    """
    out = resolve_output_folder(spark, out_dir, "fact_csv_round_trip")
    out.require_apart_from(data_dir)
    fact, dictionary = run_concurrently(
        spark,
        lambda: write_csv(
            spread(read_table(spark, data_dir, "sales_history")),
            out / "sales_history.csv",
        ),
        lambda: _export_dictionary(read_table(spark, data_dir, "item_dictionary"), out),
    )
    return add_item_names(fact, dictionary)


def enrichment_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the completeness of weather and till fields per shop, before missing values are zero-filled.

    Returns one row per shop and column: ``total_rows`` after the weather join and the count of non-missing values
    (``present``). NaN counts as missing; an empty string does not.
    """
    lines, shops, weather = read_tables(
        spark, data_dir, "till_lines", "shops", "weather_hourly"
    )
    return join_coverage(filter_timestamped_lines(lines), shops, weather).select(
        "shop_id", "column_name", "total_rows", "present"
    )


def weather_repeated_hours(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Report the duplicate weather join keys that cause fan-out in the fact table.

    Returns one row per station and hour with multiple readings: the number of distinct readings, the ``lines`` sold in
    that hour and the ``extra_rows`` added by the join. With ``strict``, any such hour fails the job.
    """
    lines, shops, weather = read_tables(
        spark, data_dir, "till_lines", "shops", "weather_hourly"
    )
    duplicate_hours = repeated_hours(filter_timestamped_lines(lines), shops, weather)
    if strict:
        raise_if_not_empty(
            duplicate_hours, "some stations have several readings in one hour"
        )
    return duplicate_hours


def weather_carry_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attach weather to till lines with an as-of join, which neither drops nor duplicates lines.

    Returns one row per line with a valid timestamp. Each measure is the station's latest value at or before the sale,
    regardless of age, taking the maximum on ties. ``temp_observed_at`` shows how stale the temperature is.
    Rain and snow are not forward-filled.
    """
    lines, shops, weather = read_tables(
        spark, data_dir, "till_lines", "shops", "weather_hourly"
    )
    return join_last_known_weather(
        filter_timestamped_lines(lines), shops, weather
    ).select(
        "line_no",
        "shop_id",
        "date_time",
        col("temp_c_observed_at").alias("temp_observed_at"),
        *LASTING_MEASURES,
    )


def daily_sales_with_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily sales per shop and enrich them with weather and holidays.

    Returns one row per shop and date: units, receipts, min and max temperature, total rain (counting each hour once)
    and a holiday flag matched on month and day.
    """
    lines, *lookups = read_tables(
        spark, data_dir, "till_lines", "shops", "weather_hourly", "holidays"
    )
    return daily_context(filter_timestamped_lines(lines), *lookups)


def quarantine_invalid_timestamps(raw: DataFrame, out: Folder) -> None:
    """Write till lines with a null or invalid timestamp to the quarantine folder."""
    (out / "quarantine/untimed_lines.parquet").write_parquet(untimed_lines(raw))


def _export_dictionary(dictionary: DataFrame, out: Folder) -> DataFrame:
    return write_csv(
        dictionary.select(*ITEM_DICTIONARY.names).orderBy("item_id"),
        out / "item_dictionary.csv",
    )
