"""Read and validate the till CSV files that shops upload, stored as one row per file."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    lit,
    posexplode,
    shiftrightunsigned,
    split,
    substring_index,
    timestamp_add,
    unix_micros,
    when,
    xxhash64,
)

from tillcast.functions.clock import parse_day_first
from tillcast.functions.text import has_csv_fields, parse_csv_line
from tillcast.operators.rows import last_row_per_key, with_column_once
from tillcast.schemas import BIGINT, INT, STRING, struct_of
from tillcast.sources.folders import Folder

# A shop may re-upload a file under the same name; the latest upload supersedes earlier ones.
UPLOAD_KEY = ("shop_id", "file_name")
UPLOAD_ORDER_COLUMNS = ("landed_at", "file_id")

# Fields are read as strings and cast only after they pass validation.
LINE_FIELDS_SCHEMA = struct_of(
    transaction_no=STRING,
    item=STRING,
    date_time=STRING,
    period_day=STRING,
    weekday_weekend=STRING,
)
BAD_LINES_SCHEMA = struct_of(
    file_id=BIGINT,
    shop_id=BIGINT,
    file_name=STRING,
    file_line=INT,
    text=STRING,
    fault=STRING,
)

_LINES_PER_CHUNK = 1000


def read_upload_folder(folder: Folder) -> DataFrame:
    """Read the CSV files in ``shop_id=<n>`` subfolders as ``till_files``, with modification time as ``landed_at``.

    ``file_id`` is a deterministic hash of shop, name, modification time and size, so an overwritten file gets a new id.
    """
    files = (
        folder.spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.csv")
        .load(folder.path)
    )
    file_name = substring_index("path", "/", -1)
    mtime = unix_micros("modificationTime")
    return files.select(
        shiftrightunsigned(
            xxhash64(col("shop_id").cast("bigint"), file_name, mtime, "length"), 1
        ).alias("file_id"),
        col("shop_id").cast("bigint"),
        file_name.alias("file_name"),
        timestamp_add(
            "MICROSECOND", mtime, lit("1970-01-01").cast("timestamp_ntz")
        ).alias("landed_at"),
        col("content").cast("string").alias("body"),
    )


def get_latest_uploads(files: DataFrame) -> DataFrame:
    """Return the metadata of the latest upload for each shop and file name, without reading file bodies."""
    return last_row_per_key(
        files.select(*UPLOAD_KEY, *UPLOAD_ORDER_COLUMNS),
        UPLOAD_KEY,
        UPLOAD_ORDER_COLUMNS,
    )


def parse_and_validate_lines(files: DataFrame) -> DataFrame:
    """Parse each non-empty line after the header into ``fields``. Invalid lines also get a ``fault`` and raw ``text``.

    Lines are repartitioned in chunks before parsing, so a very large file is split across tasks.
    """
    lines = (
        files.select(
            "file_id",
            *UPLOAD_KEY,
            posexplode(split("body", r"\r?\n")).alias("_index", "text")
        )
        .filter((col("_index") > 0) & (col("text") != ""))
        .repartition("file_id", floor(col("_index") / _LINES_PER_CHUNK))
        .withColumn("file_line", col("_index") + 1)
        .drop("_index")
    )
    text, fields = col("text"), col("fields")
    is_well_formed = has_csv_fields(text, len(LINE_FIELDS_SCHEMA))
    lines = with_column_once(
        lines, "fields", when(is_well_formed, parse_csv_line(text, LINE_FIELDS_SCHEMA))
    )
    lines = with_column_once(lines, "date_time", parse_day_first(fields["date_time"]))
    error_code = (
        when(fields.isNull(), "bad_fields")
        .when(~fields["transaction_no"].rlike(r"\A[0-9]{1,18}\z"), "bad_transaction")
        .when(col("date_time").isNull(), "bad_time")
    )
    return lines.withColumn("fault", error_code).withColumn(
        "text", when(col("fault").isNotNull(), text)
    )


def good_lines(parsed_lines: DataFrame) -> DataFrame:
    """Return the valid lines from ``parse_and_validate_lines`` as typed sales records."""
    return parsed_lines.filter(col("fault").isNull()).select(
        "file_id",
        "file_line",
        "shop_id",
        col("fields.transaction_no").try_cast("bigint").alias("transaction_no"),
        "fields.item",
        "date_time",
        "fields.period_day",
        "fields.weekday_weekend",
    )


def bad_lines(parsed_lines: DataFrame) -> DataFrame:
    """Return the invalid lines from ``parse_and_validate_lines`` with their file, line number, text and error code."""
    return parsed_lines.filter(col("fault").isNotNull()).select(*BAD_LINES_SCHEMA.names)


def audit_uploads(files: DataFrame) -> DataFrame:
    """Summarise each upload: whether it is current, its valid and invalid line counts, and its sale time range."""
    sale_time = when(col("fault").isNull(), col("date_time"))
    file_stats = (
        parse_and_validate_lines(files)
        .groupBy("file_id")
        .agg(
            count(sale_time).alias("good_lines"),
            count("fault").alias("bad_lines"),
            F.min(sale_time).alias("first_sale"),
            F.max(sale_time).alias("last_sale"),
        )
    )
    latest_uploads = get_latest_uploads(files).select(
        "file_id", lit(True).alias("is_current")
    )
    return (
        files.select("file_id", *UPLOAD_KEY)
        .join(latest_uploads, "file_id", "left")
        .join(file_stats, "file_id", "left")
        .fillna({"is_current": False, "good_lines": 0, "bad_lines": 0})
    )
