"""Incremental daily item sales from till uploads. A corrected upload fully replaces its previous version."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, to_date

from tillcast.operators.counts import units_sold
from tillcast.schemas import BIGINT, DATE, STRING, WALL_CLOCK, struct_of
from tillcast.session import run_concurrently
from tillcast.sources.store import Store, Table
from tillcast.sources.uploads import (
    BAD_LINES_SCHEMA,
    UPLOAD_ORDER_COLUMNS,
    UPLOAD_KEY,
    bad_lines,
    parse_and_validate_lines,
    get_latest_uploads,
)

_ITEM_DAY_KEY = ("shop_id", "item", "sale_date")
_SALES_FIELDS = {
    "shop_id": BIGINT,
    "item": STRING,
    "sale_date": DATE,
    "sales": BIGINT,
    "last_sale": WALL_CLOCK,
}
_SHOP_DAY_PARTITIONING = {"time": "sale_date", "bucket_by": "shop_id"}

APPLIED_UPLOADS = Table(
    "applied_uploads",
    struct_of(shop_id=BIGINT, file_name=STRING, landed_at=WALL_CLOCK, file_id=BIGINT),
    UPLOAD_KEY,
    bucket_by="shop_id",
)
UPLOAD_SALES = Table(
    "upload_sales",
    struct_of(file_name=STRING, **_SALES_FIELDS),
    (*_ITEM_DAY_KEY, "file_name"),
    **_SHOP_DAY_PARTITIONING
)
DAILY_ITEM_SALES = Table(
    "daily_item_sales",
    struct_of(**_SALES_FIELDS),
    _ITEM_DAY_KEY,
    **_SHOP_DAY_PARTITIONING
)
QUARANTINED_LINES = Table("quarantine", BAD_LINES_SCHEMA)
UPLOAD_TABLES = (APPLIED_UPLOADS, UPLOAD_SALES, DAILY_ITEM_SALES, QUARANTINED_LINES)


def apply_uploads(store: Store, files: DataFrame) -> None:
    """Apply new uploads and newer versions of those already applied. Each file body is parsed at most once."""
    write_uploads(store, files)
    store.commit()


def write_uploads(store: Store, files: DataFrame) -> DataFrame:
    """Apply uploads without committing. Return the recomputed item-days, with null ``sales`` for deleted ones."""
    new_uploads = store.write(APPLIED_UPLOADS, _filter_newer_uploads(store, files))
    upload_keys = new_uploads.select(*UPLOAD_KEY)
    lines = store.stage(
        "lines",
        parse_and_validate_lines(files.join(new_uploads, "file_id", "left_semi")),
    )

    # Rows from superseded uploads become tombstones (null sales), so they are deleted and their days are recomputed.
    tombstones = store.read(UPLOAD_SALES, matching=upload_keys).drop(
        "sales", "last_sale"
    )
    updates = _aggregate_upload_sales(lines).unionByName(
        tombstones, allowMissingColumns=True
    )
    is_deleted = col("sales").isNull()
    changed, _ = run_concurrently(
        files.sparkSession,
        lambda: store.write(UPLOAD_SALES, updates, deleted=is_deleted),
        lambda: store.write(QUARANTINED_LINES, bad_lines(lines)),
    )

    unchanged = store.read(UPLOAD_SALES, matching=changed.select(*_ITEM_DAY_KEY)).join(
        upload_keys, upload_keys.columns, "left_anti"
    )
    daily_sales = (
        changed.unionByName(unchanged)
        .groupBy(*_ITEM_DAY_KEY)
        .agg(F.sum("sales").alias("sales"), F.max("last_sale").alias("last_sale"))
    )
    return store.write(DAILY_ITEM_SALES, daily_sales, deleted=is_deleted)


def _filter_newer_uploads(store: Store, files: DataFrame) -> DataFrame:
    incoming = store.stage("offered", get_latest_uploads(files))
    version = struct(*UPLOAD_ORDER_COLUMNS)
    applied = store.read(APPLIED_UPLOADS, matching=incoming.select(*UPLOAD_KEY))
    joined = incoming.join(
        applied.select(*UPLOAD_KEY, version.alias("_applied")), list(UPLOAD_KEY), "left"
    )
    return joined.filter(col("_applied").isNull() | (version > col("_applied")))


def _aggregate_upload_sales(parsed_lines: DataFrame) -> DataFrame:
    valid_lines = parsed_lines.filter(
        col("fault").isNull() & col("fields.item").isNotNull()
    )
    return valid_lines.groupBy(
        *UPLOAD_KEY, "fields.item", to_date("date_time").alias("sale_date")
    ).agg(units_sold(), F.max("date_time").alias("last_sale"))
