"""Streaming jobs that incrementally update the fact table, sales totals and receipts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, collect_list, flatten, sort_array, struct
from pyspark.sql.types import ArrayType

from tillcast.incremental.uploads import DAILY_ITEM_SALES, UPLOAD_TABLES, apply_uploads
from tillcast.operators.counts import sales_by_bin, sum_counts
from tillcast.operators.enrichment import build_fact, weather_around
from tillcast.operators.till_lines import filter_timestamped_lines, untimed_lines
from tillcast.schemas import (
    BIGINT,
    SALES_FACT,
    STRING,
    TILL_LINES,
    WALL_CLOCK,
    struct_of,
)
from tillcast.session import run_concurrently
from tillcast.sources.folders import resolve_output_folder
from tillcast.sources.store import Store, Table
from tillcast.sources.tables import read_tables
from tillcast.streaming.runner import CATCH_UP_BATCHES, StreamJob

FACT = Table("sales_fact", SALES_FACT)
QUARANTINED_LINES = Table("quarantine", TILL_LINES)
BINS = Table(
    "ten_minute_sales",
    struct_of(shop_id=BIGINT, bin_start=WALL_CLOCK, sales=BIGINT),
    key=["shop_id", "bin_start"],
    time="bin_start",
    bucket_by="shop_id",
)
RECEIPTS = Table(
    "receipts",
    struct_of(
        shop_id=BIGINT,
        transaction_no=BIGINT,
        opened_at=WALL_CLOCK,
        closed_at=WALL_CLOCK,
        lines=ArrayType(struct_of(line_no=BIGINT, item=STRING)),
    ),
    key=["shop_id", "transaction_no"],
    serial="transaction_no",
    bucket_by="shop_id",
)


def build_enrichment_stream(
    shops: DataFrame,
    weather: DataFrame,
    holidays: DataFrame,
    item_dictionary: DataFrame,
) -> StreamJob:
    """Build a stream that appends till lines to the fact table and quarantines those without a valid timestamp."""

    def enrich(lines: DataFrame) -> DataFrame:
        return build_fact(
            lines, shops, weather_around(lines, weather), holidays, item_dictionary
        )

    def append_sales(store: Store, lines: DataFrame) -> None:
        run_concurrently(
            lines.sparkSession,
            lambda: store.write(FACT, enrich(filter_timestamped_lines(lines))),
            lambda: store.write(QUARANTINED_LINES, untimed_lines(lines)),
        )
        store.commit()

    return StreamJob("till_lines", [FACT, QUARANTINED_LINES], append_sales)


def _upsert_bins(store: Store, lines: DataFrame) -> None:
    store.fold(BINS, sales_by_bin(filter_timestamped_lines(lines)), sum_counts)
    store.commit()


def _upsert_receipts(store: Store, lines: DataFrame) -> None:
    partial_receipts = (
        filter_timestamped_lines(lines)
        .dropna(subset=["transaction_no", "item"])
        .select(
            *RECEIPTS.key,
            col("date_time").alias("opened_at"),
            col("date_time").alias("closed_at"),
            array(struct("line_no", "item")).alias("lines"),
        )
    )
    store.fold(
        RECEIPTS, _merge_partial_receipts(partial_receipts), _merge_partial_receipts
    )
    store.commit()


def _merge_partial_receipts(parts: DataFrame) -> DataFrame:
    return parts.groupBy(*RECEIPTS.key).agg(
        F.min("opened_at").alias("opened_at"),
        F.max("closed_at").alias("closed_at"),
        sort_array(flatten(collect_list("lines"))).alias("lines"),
    )


TEN_MINUTE_STREAM = StreamJob(
    "till_lines", [BINS], _upsert_bins, columns=["shop_id", "date_time"]
)
RECEIPT_STREAM = StreamJob(
    "till_lines",
    [RECEIPTS],
    _upsert_receipts,
    columns=[*RECEIPTS.key, "line_no", "item", "date_time"],
)
UPLOAD_STREAM = StreamJob("till_files", UPLOAD_TABLES, apply_uploads)


def stream_enrich_sales(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    batches: int = CATCH_UP_BATCHES
) -> DataFrame:
    """Enrich incoming till lines and append them to the fact table.

    The output matches ``enrich_sales``, except that item ids come from the saved dictionary so they stay consistent
    with trained models; unknown item names map to null. Lines without a valid timestamp are quarantined.
    """
    job = build_enrichment_stream(
        *read_tables(
            spark, data_dir, "shops", "weather_hourly", "holidays", "item_dictionary"
        )
    )
    return job.catch_up(
        data_dir, resolve_output_folder(spark, out_dir, "stream_enrich_sales"), batches
    ).read(FACT)


def stream_ten_minute_sales(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    batches: int = CATCH_UP_BATCHES
) -> DataFrame:
    """Incrementally aggregate each shop's sales into ten-minute bins.

    Returns one row per shop and ``bin_start`` with a sale. Lines are binned by sale time, however late they arrive.
    """
    out = resolve_output_folder(spark, out_dir, "stream_ten_minute_sales")
    return TEN_MINUTE_STREAM.catch_up(data_dir, out, batches).read(BINS)


def stream_daily_item_sales(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    batches: int = CATCH_UP_BATCHES
) -> DataFrame:
    """Update daily item sales as till files and their corrections are uploaded.

    Returns one row per shop, item and date, with its units and ``last_sale``. Uploads may arrive out of order: as in
    ``daily_sales_upsert``, only the latest upload of each file name is used.
    """
    out = resolve_output_folder(spark, out_dir, "stream_daily_item_sales")
    return UPLOAD_STREAM.catch_up(data_dir, out, batches).read(DAILY_ITEM_SALES)


def stream_baskets(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    batches: int = CATCH_UP_BATCHES
) -> DataFrame:
    """Reconstruct receipts from lines that arrive in different micro-batches.

    Returns one row per shop and receipt number, with its ``item_names`` in line order and its first and last timestamp.
    Lines without a receipt number, an item or a valid timestamp are dropped.
    """
    store = RECEIPT_STREAM.catch_up(
        data_dir, resolve_output_folder(spark, out_dir, "stream_baskets"), batches
    )
    return (
        store.read(RECEIPTS).withColumn("item_names", col("lines.item")).drop("lines")
    )
