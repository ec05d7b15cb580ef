"""Raw till lines: timestamp parsing, validation and arrival profiling."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    count,
    count_distinct,
    count_if,
    explode,
    get,
    greatest,
    lit,
    nullif,
    pmod,
    sort_array,
    split,
    to_date,
    when,
)

from tillcast.functions.clock import minutes_between, parse_day_first
from tillcast.functions.values import recode
from tillcast.operators.rows import broadcast_if_small, top_n_per_key, with_column_once
from tillcast.operators.series import Series
from tillcast.schemas import SHOP_KEY
from tillcast.sources.folders import materialize

# The only valid day types in till data, mapped to their codes in the fact table.
DAY_TYPE_CODES = {"weekday": 0, "weekend": 1}

# More hash buckets give tighter bounds when pre-filtering a shop's first and last lines.
_BUCKETS_PER_RANK = 4


def with_sale_time(lines: DataFrame) -> DataFrame:
    """Parse ``date_time`` into ``sale_time`` (null if missing or invalid). No-op if the column already exists."""
    if "sale_time" in lines.columns:
        return lines
    return with_column_once(lines, "sale_time", parse_day_first(col("date_time")))


def filter_timestamped_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that have a valid timestamp, with ``date_time`` parsed."""
    valid = with_sale_time(lines).filter(col("sale_time").isNotNull())
    return valid.withColumn("date_time", col("sale_time")).drop("sale_time")


def untimed_lines(lines: DataFrame) -> DataFrame:
    """Return the lines rejected by ``filter_timestamped_lines``, unchanged."""
    return with_sale_time(lines).filter(col("sale_time").isNull()).drop("sale_time")


def with_failed_checks(lines: DataFrame, shops: DataFrame) -> DataFrame:
    """Add ``reasons``, an array of the validation checks each line fails, or null if all pass."""
    raw_time = col("date_time")
    failures = {
        "no_time": raw_time.isNull(),
        "bad_time": raw_time.isNotNull() & col("sale_time").isNull(),
        "no_item": col("item").isNull(),
        "no_transaction": col("transaction_no").isNull(),
        "bad_day_kind": recode(col("weekday_weekend"), DAY_TYPE_CODES).isNull(),
        "unknown_shop": col("_known").isNull(),
    }
    reasons_csv = concat_ws(
        ",", *[when(condition, reason) for reason, condition in failures.items()]
    )
    reasons = split(nullif(reasons_csv, lit("")), ",")
    known_shops = shops.select("shop_id", lit(True).alias("_known"))
    return (
        with_sale_time(lines)
        .join(known_shops, "shop_id", "left")
        .select(*lines.columns, reasons.alias("reasons"))
    )


def build_failure_report(checked_lines: DataFrame) -> DataFrame:
    """Explode the output of ``with_failed_checks`` to one row per line and reason, with the invalid value if any."""
    reason = col("reason")
    bad_value = when(reason == "bad_time", col("date_time")).when(
        reason == "bad_day_kind", col("weekday_weekend")
    )
    failures = checked_lines.withColumn("reason", explode("reasons"))
    return failures.select("line_no", "reason", "shop_id", bad_value.alias("bad_value"))


def compute_arrival_delays(lines: DataFrame) -> DataFrame:
    """Count each shop's late lines (those arriving after a later sale) and compute the maximum delay in minutes."""
    arrivals = Series(SHOP_KEY, ["line_no"]).cut_to_fit(lines)
    sales = filter_timestamped_lines(lines).select("shop_id", "line_no", "date_time")
    sales = arrivals.with_running(sales, "latest", col("date_time"), F.max, greatest)
    delay = minutes_between(col("date_time"), col("latest"))
    return sales.groupBy("shop_id").agg(
        count("*").alias("lines"),
        count_if(delay > 0).alias("late_lines"),
        count_if(delay > 24 * 60).alias("over_a_day"),
        F.max(delay).alias("max_delay_minutes"),
    )


def build_shop_profiles(lines: DataFrame) -> DataFrame:
    """Profile each shop: line count, line number and sale time ranges, and distinct items and selling days."""
    return (
        with_sale_time(lines)
        .groupBy("shop_id")
        .agg(
            count("*").alias("lines"),
            F.min("line_no").alias("first_line_no"),
            F.max("line_no").alias("last_line_no"),
            count_distinct("item").alias("distinct_items"),
            F.min("sale_time").alias("first_sale"),
            F.max("sale_time").alias("last_sale"),
            count_distinct(to_date("sale_time")).alias("selling_days"),
        )
    )


def get_first_and_last_lines(lines: DataFrame, n: int) -> DataFrame:
    """Return each shop's first and last ``n`` lines, with their ``side`` and rank from that end (``place``).

    To avoid a full sort, each shop's lines are hashed into buckets and pre-filtered. The n-th smallest bucket minimum
    has at least ``n`` lines at or below it, so no later line can be in the first ``n``. Bucket maxima bound the last.
    """
    line_no, bound_rank = col("line_no"), max(n, 1)
    buckets = lines.groupBy(
        col("shop_id").alias("_shop"),
        pmod(F.hash(line_no), lit(_BUCKETS_PER_RANK * bound_rank)),
    )
    bucket_ranges = buckets.agg(
        F.min(line_no).alias("_lowest"), F.max(line_no).alias("_highest")
    )
    bounds = bucket_ranges.groupBy("_shop").agg(
        get(sort_array(collect_list("_lowest")), bound_rank - 1).alias("_until"),
        get(sort_array(collect_list("_highest"), asc=False), bound_rank - 1).alias(
            "_from"
        ),
    )
    is_interior = [
        col("shop_id").eqNullSafe(col("_shop")),
        line_no > col("_until"),
        line_no < col("_from"),
    ]
    candidates = materialize(
        lines.join(broadcast_if_small(materialize(bounds)), is_interior, "left_anti")
    )
    first = top_n_per_key(candidates, SHOP_KEY, [line_no.asc()], n).withColumn(
        "side", lit("first")
    )
    last = top_n_per_key(candidates, SHOP_KEY, [line_no.desc()], n).withColumn(
        "side", lit("last")
    )
    return first.unionByName(last).select(
        "shop_id", "side", "place", *lines.drop("shop_id").columns
    )
