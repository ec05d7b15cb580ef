"""Incremental daily feature updates for new and late-arriving sales, without a full rebuild."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count_if,
    lit,
    struct,
    when,
    zeroifnull,
)

from tillcast.errors import raise_if_not_empty
from tillcast.operators.counts import sales_by_item_day, sum_counts
from tillcast.operators.daily_features import (
    DAILY_COUNT_SCHEMA,
    DAILY_FEATURE_SCHEMA,
    DAILY_FEATURES,
    SERIES_DAY_KEY,
    WARM_UP_DAYS,
    add_daily_features,
)
from tillcast.schemas import BIGINT, SHOP_ITEM_KEY, STRING, extend_schema
from tillcast.sources.store import Store, Table

_STORED_FEATURE_SCHEMA = extend_schema(
    DAILY_FEATURE_SCHEMA, previous_sales=BIGINT, change=STRING
)

STORED_COUNTS = Table(
    "daily_counts",
    DAILY_COUNT_SCHEMA,
    SERIES_DAY_KEY,
    time="sale_date",
    bucket_by="shop_id",
)
STORED_FEATURES = Table(
    "daily_features",
    _STORED_FEATURE_SCHEMA,
    SERIES_DAY_KEY,
    time="sale_date",
    bucket_by="shop_id",
)
FEATURE_TABLES = (STORED_COUNTS, STORED_FEATURES)


def update_daily_features(store: Store, fact: DataFrame) -> None:
    """Update the stored features from ``fact``, the full fact table. No load is written if it has no new rows.

    New rows are normally those above the ``line_no`` high-water mark. A count and checksum of the other rows verify
    this; on a mismatch, all daily counts are recomputed and compared. Raises ``DataError`` if a stored day is missing.

    Only series with new sales are recomputed, from their stored daily counts, and only changed feature rows are
    written, each with its ``change`` type and ``previous_sales``.
    """
    state = store.notes()
    is_processed = (col("line_no") <= state.get("last_line_no")).eqNullSafe(True)
    last_line_no, processed_checksum, checksum = fact.agg(
        F.max("line_no"),
        _count_and_checksum(is_processed),
        _count_and_checksum(lit(True)),
    ).first()
    if last_line_no is None or checksum == state.get("lines"):
        return

    is_append_only = processed_checksum == state.get("lines", processed_checksum)
    deltas = (
        sales_by_item_day(fact.filter(~is_processed))
        if is_append_only
        else _compute_count_deltas(store, sales_by_item_day(fact))
    )
    updated_counts = store.fold(STORED_COUNTS, deltas, sum_counts)
    features = (
        _affected_features(store, updated_counts)
        if store.loads
        else add_daily_features(updated_counts)
    )

    values = struct("sales", *DAILY_FEATURES)
    previous_values = col("_before")
    stored = store.read(STORED_FEATURES, matching=features.select(*SERIES_DAY_KEY))
    stored = stored.select(*SERIES_DAY_KEY, values.alias("_before"))
    changed = features.join(stored, list(SERIES_DAY_KEY), "left").filter(
        ~values.eqNullSafe(previous_values)
    )
    change_type = when(previous_values.isNull(), "insert").otherwise("update")
    store.write(
        STORED_FEATURES,
        changed.withColumns(
            {"previous_sales": previous_values["sales"], "change": change_type}
        ),
    )
    store.commit(last_line_no=last_line_no, lines=checksum)


def _count_and_checksum(condition: Column) -> Column:
    """Aggregate the rows matching ``condition`` into a string of their count and a checksum of their line numbers."""
    checksum = F.sum(when(condition, F.hash("line_no")).cast("decimal(20, 0)"))
    return concat_ws(":", count_if(condition), checksum)


def _compute_count_deltas(store: Store, counts: DataFrame) -> DataFrame:
    """Return the deltas to add to the stored daily counts so that they match ``counts``."""
    stored = store.read(STORED_COUNTS).withColumnRenamed("sales", "_stored")
    joined = counts.join(stored, list(SERIES_DAY_KEY), "full")
    changed = store.stage(
        "differences", joined.filter(~col("sales").eqNullSafe(col("_stored")))
    )
    raise_if_not_empty(
        changed.filter(col("sales").isNull()),
        "the fact table has lost days that were applied",
    )
    return changed.select(
        *SERIES_DAY_KEY, (col("sales") - zeroifnull("_stored")).alias("sales")
    )


def _affected_features(store: Store, updated_counts: DataFrame) -> DataFrame:
    """Recompute features for each updated day and the next seven selling days, whose lookback windows include it."""
    history = store.read(STORED_COUNTS, matching=updated_counts.select(*SHOP_ITEM_KEY))
    unchanged_counts = history.join(
        updated_counts, list(SERIES_DAY_KEY), "left_anti"
    ).withColumn("_affected", lit(False))
    daily_counts = unchanged_counts.unionByName(
        updated_counts.withColumn("_affected", lit(True))
    )
    lookback_window = (
        Window.partitionBy(*SHOP_ITEM_KEY)
        .orderBy("sale_date")
        .rowsBetween(-WARM_UP_DAYS, 0)
    )
    features = add_daily_features(
        daily_counts.withColumn("_affected", F.max("_affected").over(lookback_window))
    )
    return store.stage(
        "affected_features", features.filter("_affected").drop("_affected")
    )
