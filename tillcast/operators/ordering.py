"""Global row numbers and split boundaries, computed without a single-partition sort."""

from bisect import bisect_right
from collections.abc import Iterator, Sequence
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, from_json, get, lit, percentile_approx

from tillcast.operators.series import BLOCK_COLUMN, Series, block_rows

# Load boundaries have a relative error of 1 / accuracy. A low value keeps the sketches merged by a single task small.
_LOAD_QUANTILE_ACCURACY = 200


def floor_fraction(total: int, fraction: float) -> int:
    """Return ``floor(fraction * total)`` without floating-point rounding error."""
    return int(Fraction(str(fraction)) * total)


def add_row_numbers(
    df: DataFrame, order_by: Sequence[str], output_col: str, start: int = 0
) -> tuple[DataFrame, int]:
    """Add global row numbers from ``start``, and return the result with its row count. ``order_by`` must be unique.

    Rows are numbered within each block and offset by the sizes of the preceding blocks. ``df`` is scanned several
    times and shuffled once, so materialize it first if it is expensive to compute.
    """
    series, offsets = _compute_block_offsets(df, order_by)
    offsets_array = from_json(lit(str(offsets)), "array<bigint>")
    block_row_number = F.row_number().over(
        Window.partitionBy(BLOCK_COLUMN).orderBy(*order_by)
    )
    row_number = get(offsets_array, BLOCK_COLUMN) + block_row_number + (start - 1)
    return (
        series.with_block(df).withColumn(output_col, row_number).drop(BLOCK_COLUMN),
        offsets[-1],
    )


def find_split_boundary(
    df: DataFrame, order_by: Sequence[str], fraction: float
) -> Column:
    """Return the ``order_by`` values of the row at zero-based position ``floor(fraction * n)`` as a struct literal.

    The result is null if there is no such row. Row counts narrow the search to one block, so no rows are shuffled.
    """
    series, offsets = _compute_block_offsets(df, order_by)
    position = floor_fraction(offsets[-1], fraction)
    if position >= offsets[-1]:
        return get(series.places_literal(df, []), 0)
    while series.cuts:
        block = bisect_right(offsets, position) - 1
        df = series.with_block(df).filter(col(BLOCK_COLUMN) == block).drop(BLOCK_COLUMN)
        position = position - offsets[block]
        if offsets[block + 1] - offsets[block] < 3 * block_rows(df.sparkSession):
            break
        series, offsets = _compute_block_offsets(df, order_by)
    boundary_keys = series.collect_places(
        df.select(*order_by).orderBy(*order_by).offset(position).limit(1)
    )
    return get(series.places_literal(df, boundary_keys), 0)


def compute_load_boundaries(
    df: DataFrame, arrival_col: str, num_loads: int
) -> list[int]:
    """Return the inclusive upper bounds on ``arrival_col`` for up to ``num_loads`` loads of roughly equal size."""
    fractions = [i / num_loads for i in range(1, num_loads + 1)]
    quantiles, max_arrival = df.agg(
        percentile_approx(arrival_col, fractions, _LOAD_QUANTILE_ACCURACY),
        F.max(arrival_col),
    ).first()
    return (
        []
        if max_arrival is None
        else sorted(
            {min(quantile, max_arrival) for quantile in quantiles[:-1]} | {max_arrival}
        )
    )


def iter_incremental_loads(
    df: DataFrame, arrival_col: str, num_loads: int
) -> Iterator[tuple[DataFrame, int]]:
    """Yield each load defined by ``compute_load_boundaries``, with its high watermark on ``arrival_col``."""
    remaining = df
    for watermark in compute_load_boundaries(df, arrival_col, num_loads):
        yield remaining.filter(col(arrival_col) <= watermark), watermark
        remaining = df.filter(col(arrival_col) > watermark)


def _compute_block_offsets(
    df: DataFrame, order_by: Sequence[str]
) -> tuple[Series, list[int]]:
    """Return one series covering the whole table, and its block start offsets followed by the total row count."""
    series, row_count = Series((), order_by), df.count()
    if row_count < 2 * block_rows(df.sparkSession):
        return series, [0, row_count]
    series = series.cut_to_fit(df)
    block_sizes = dict(series.with_block(df).groupBy(BLOCK_COLUMN).count().collect())
    return series, list(
        accumulate(
            (block_sizes.get(block, 0) for block in range(len(series.cuts) + 1)),
            initial=0,
        )
    )
