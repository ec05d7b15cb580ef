"""Jobs that maintain the holiday calendar and analyse holiday sales."""

from pyspark.sql import DataFrame, SparkSession

from tillcast.incremental.context import CALENDAR, upsert_calendar
from tillcast.operators.holidays import compare_holiday_flags, item_holiday_uplift
from tillcast.sources.csv_files import write_csv
from tillcast.sources.folders import resolve_output_folder
from tillcast.sources.replies import extract_published_holidays
from tillcast.sources.store import Store
from tillcast.sources.tables import read_table, read_tables

# The region of the published calendar that applies to the shops.
DIVISION = "scotland"


def holiday_calendar_extract(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    division: str = DIVISION
) -> DataFrame:
    """Extract the shops' holidays from the published calendar document.

    Returns one row per event for ``division`` in the latest valid response, in published order, including duplicate and
    undated events. Writes ``holidays.csv``, which the other jobs accept as their ``holidays`` table.
    """
    output_folder = resolve_output_folder(spark, out_dir, "holiday_calendar_extract")
    holidays_df = extract_published_holidays(
        read_table(spark, data_dir, "responses"), division
    )
    return write_csv(holidays_df, output_folder / "holidays.csv")


def holiday_calendar_merge(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    division: str = DIVISION
) -> DataFrame:
    """Upsert published holidays into the stored calendar, retaining years that are no longer published.

    The table in ``stored_calendar/`` is seeded from ``holidays``. Each published year overwrites the stored year, which
    removes stale entries for withdrawn or moved holidays. Returns the distinct dated holidays with their ``origin``,
    'published' or 'stored'.
    """
    store = Store(
        resolve_output_folder(spark, out_dir, "holiday_calendar_merge")
        / "stored_calendar",
        [CALENDAR],
    )
    if not store.loads:
        upsert_calendar(store, read_table(spark, data_dir, "holidays"), "stored")
    upsert_calendar(
        store,
        extract_published_holidays(read_table(spark, data_dir, "responses"), division),
        "published",
    )
    return store.read(CALENDAR).drop("year")


def holiday_flag_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare holiday matching modes to find sales flagged only because of another year's holiday.

    Returns one row per shop and selling date with its sales, the ``by_month_day`` flag that enrichment uses by default,
    and the exact-match ``by_date`` flag.
    """
    return compare_holiday_flags(
        *read_tables(spark, data_dir, "sales_history", "holidays")
    )


def holiday_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each item's holiday sales uplift to guide baking quantities.

    Returns one row per item. ``uplift`` is the ratio of sales per trading day on exact holiday dates to that on other
    days. It covers all trading days of the shops that ever sold the item, including days when the item had no sales,
    and is null if there are no holiday trading days or no non-holiday sales.
    """
    return item_holiday_uplift(
        *read_tables(spark, data_dir, "sales_history", "holidays")
    )
