"""Row-level DataFrame helpers shared across jobs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import array, broadcast, col, desc, explode, row_number

# Broadcast threshold for tables with two or three numeric columns, equivalent to a few tens of megabytes.
MAX_BROADCAST_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the row count allows. Expects a materialized table with only a few numeric columns."""
    return broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def with_column_once(df: DataFrame, output_col: str, expr: Column) -> DataFrame:
    """Add a column whose expensive expression is evaluated only once, even if it is later filtered or joined on.

    Predicate pushdown inlines a projected expression into every filter, which would parse the same text several
    times. Wrapping it in a generator blocks pushdown for this column; filters on other columns still reach the scan.
    """
    return df.withColumn(output_col, explode(array(expr)))


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows per key, with their one-based rank in ``place``.

    Each task keeps only its local top ``n`` per key before the shuffle, so skewed keys are safe.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", rank).filter(col("place") <= n)


def last_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the last row by ``order_by``, which must be unique within each key."""
    return top_n_per_key(df, keys, [desc(name) for name in order_by], 1).drop("place")
