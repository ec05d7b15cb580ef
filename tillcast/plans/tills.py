"""Ingestion and data quality jobs for uploaded till files and raw till lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillcast.incremental.uploads import DAILY_ITEM_SALES, UPLOAD_TABLES, apply_uploads
from tillcast.operators.ordering import iter_incremental_loads
from tillcast.operators.till_lines import (
    compute_arrival_delays,
    build_failure_report,
    get_first_and_last_lines,
    build_shop_profiles,
    with_failed_checks,
)
from tillcast.session import run_concurrently
from tillcast.sources.folders import materialize, resolve_output_folder
from tillcast.sources.store import Store
from tillcast.sources.tables import read_table, spread
from tillcast.sources.uploads import (
    audit_uploads,
    bad_lines,
    parse_and_validate_lines,
    get_latest_uploads,
    good_lines,
)


def till_file_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse the shops' uploaded CSV files into one typed row per unit sold.

    Only the latest upload per shop and file name is used, even if it is empty. ``file_id`` and ``file_line`` preserve
    the file order. A valid line has five fields, closed quotes, a numeric or empty transaction ID and a valid
    timestamp. Whitespace is not trimmed.

    Writes valid lines to ``uploaded_lines.parquet`` and invalid lines, with their raw text, to
    ``quarantine/upload_lines.parquet``.
    """
    output_folder = resolve_output_folder(spark, out_dir, "till_file_ingest")
    files_df = read_table(spark, data_dir, "till_files")
    lines_df = materialize(
        parse_and_validate_lines(
            files_df.join(get_latest_uploads(files_df), "file_id", "left_semi")
        )
    )
    valid_df, _ = run_concurrently(
        spark,
        lambda: (output_folder / "uploaded_lines.parquet").write_parquet(
            good_lines(lines_df)
        ),
        lambda: (output_folder / "quarantine/upload_lines.parquet").write_parquet(
            bad_lines(lines_df)
        ),
    )
    return valid_df


def till_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each upload to identify corrupt files that a shop should resend.

    Returns one row per upload, including superseded ones, with ``is_current``, the counts of lines that
    ``till_file_ingest`` would accept and reject, and the timestamps of the first and last valid sale.
    """
    return audit_uploads(read_table(spark, data_dir, "till_files"))


def daily_sales_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, loads: int = 3
) -> DataFrame:
    """Incrementally upsert unit sales per shop, item and date from the uploads, without reprocessing old files.

    Uploads are applied in ``loads`` batches by ``file_id``. A newer upload of a file name retracts the older upload's
    counts, and rows left with zero sales are deleted. Stale or duplicate uploads are ignored, so the job is idempotent
    and can be rerun after an interruption.

    Stores the counts, applied uploads and invalid lines in ``daily_sales/``, and returns the counts.
    """
    store = Store(
        resolve_output_folder(spark, out_dir, "daily_sales_upsert") / "daily_sales",
        UPLOAD_TABLES,
    )
    for files_df, _ in iter_incremental_loads(
        read_table(spark, data_dir, "till_files"), "file_id", loads
    ):
        apply_uploads(store, files_df)
    return store.read(DAILY_ITEM_SALES).drop("last_sale")


def till_line_quarantine(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate till lines, quarantine the invalid ones and report their failed checks.

    Returns one row per invalid line and ``reason``: 'no_time', 'bad_time', 'no_item', 'no_transaction', 'bad_day_kind'
    or 'unknown_shop'. Identical lines represent separate sales and are not rejected as duplicates.

    Every line is written to exactly one of ``clean_lines.parquet`` and ``quarantine/failed_lines.parquet``.
    """
    output_folder = resolve_output_folder(spark, out_dir, "till_line_quarantine")
    lines_df = spread(read_table(spark, data_dir, "till_lines"))
    checked_df = with_failed_checks(lines_df, read_table(spark, data_dir, "shops"))
    is_valid = col("reasons").isNull()
    invalid_df, _ = run_concurrently(
        spark,
        lambda: (output_folder / "quarantine/failed_lines.parquet").write_parquet(
            checked_df.filter(~is_valid)
        ),
        lambda: (output_folder / "clean_lines.parquet").write_parquet(
            checked_df.filter(is_valid).drop("reasons")
        ),
    )
    return build_failure_report(invalid_df)


def late_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report late-arriving lines to show how long each shop's daily counts may remain incomplete.

    A line's delay is the number of minutes its event time lags the latest one already received from the shop. Returns
    one row per shop with the maximum delay and the counts of lines with a valid timestamp, late lines, and lines more
    than a day late.
    """
    return compute_arrival_delays(read_table(spark, data_dir, "till_lines"))


def shop_extents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the volume and date range of each shop's till lines.

    Returns one row per shop. Line counts, line numbers and distinct items cover all rows; the first and last sale and
    the selling days cover only rows with a valid timestamp.
    """
    return build_shop_profiles(read_table(spark, data_dir, "till_lines"))


def first_last_lines(
    spark: SparkSession, data_dir: str, *, count: int = 5
) -> DataFrame:
    """Preview the head and tail of each shop's raw feed to help detect till format changes.

    Returns the first and last ``count`` lines by ``line_no``, unmodified. In a very short feed, a line can appear in
    both the head and the tail.
    """
    return get_first_and_last_lines(read_table(spark, data_dir, "till_lines"), count)
