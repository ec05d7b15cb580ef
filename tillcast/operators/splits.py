"""Holdout splits. Each adds a ``split`` column that is independent of input order and partitioning.

All of them scan their input more than once, so materialize it first if it is expensive to compute.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_sub,
    lit,
    row_number,
    struct,
    when,
    xxhash64,
)

from tillcast.operators.ordering import (
    add_row_numbers,
    find_split_boundary,
    floor_fraction,
)

# The fraction of rows used for training, and how many days before the latest date the daily holdout starts.
TRAIN_FRACTION = 0.8
HOLDOUT_DAYS = 7

DEFAULT_SEED = 42


def in_split(split_name: str) -> Column:
    """Return whether a row belongs to the given split."""
    return col("split") == split_name


def split_by_date(
    df: DataFrame, date_col: str, holdout_days: int = HOLDOUT_DAYS
) -> DataFrame:
    """Label rows before the latest date minus ``holdout_days`` as 'train' and the rest as 'test'.

    The test set therefore spans ``holdout_days + 1`` dates.
    """
    first_test_date = df.agg(
        date_sub(F.max(date_col), holdout_days).cast("string")
    ).first()[0]
    is_train = col(date_col) < lit(first_test_date).cast("date")
    return df.withColumn("split", when(is_train, "train").otherwise("test"))


def split_by_order(
    df: DataFrame, order_by: Sequence[str], fraction: float = TRAIN_FRACTION
) -> DataFrame:
    """Label exactly the first ``floor(fraction * n)`` rows 'train', the rest 'valid'. ``order_by`` must be unique."""
    return df.withColumn(
        "split",
        _split_label(struct(*order_by) < find_split_boundary(df, order_by, fraction)),
    )


def split_at_random(
    df: DataFrame,
    key_cols: Sequence[str],
    fraction: float = TRAIN_FRACTION,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Label exactly ``floor(fraction * n)`` rows as 'train', chosen by a seeded hash of the unique key ``key_cols``."""
    hashed = df.withColumn("_lot", xxhash64(lit(seed).cast("bigint"), *key_cols))
    return split_by_order(hashed, ["_lot", *key_cols], fraction).drop("_lot")


def split_by_position(
    df: DataFrame, order_by: Sequence[str], fraction: float = TRAIN_FRACTION
) -> DataFrame:
    """Split like ``split_by_order``, but sort nulls last and add a zero-based ``row_position``."""
    null_flags, sort_cols = _nulls_last(order_by)
    numbered, row_count = add_row_numbers(
        df.withColumns(null_flags), sort_cols, "row_position"
    )
    return numbered.drop(*null_flags).withColumn(
        "split", _split_label(col("row_position") < floor_fraction(row_count, fraction))
    )


def split_without_sorting(
    df: DataFrame, order_by: Sequence[str], fraction: float = TRAIN_FRACTION
) -> DataFrame:
    """Compute the same ``split`` as ``split_by_position`` by comparing each row with the first 'valid' row.

    Only rows that tie with that boundary row are ranked.
    """
    null_flags, sort_cols = _nulls_last(order_by)
    flagged = df.withColumns(null_flags)
    sort_key = struct(*sort_cols)
    boundary = find_split_boundary(flagged, sort_cols, fraction)
    row_count, preceding_count = flagged.agg(
        count("*"), count_if(sort_key < boundary)
    ).first()
    labelled = flagged.withColumn("split", _split_label(sort_key < boundary))
    if train_shortfall := floor_fraction(row_count, fraction) - preceding_count:
        tie_rank = row_number().over(Window.partitionBy(*order_by).orderBy(*df.columns))
        tied = flagged.filter(sort_key == boundary).withColumn(
            "split", _split_label(tie_rank <= train_shortfall)
        )
        labelled = labelled.filter(sort_key != boundary).unionByName(tied)
    return labelled.drop(*null_flags)


def split_by_target_time(
    samples: DataFrame, key_cols: Sequence[str], fraction: float = TRAIN_FRACTION
) -> DataFrame:
    """Split at a cutoff time so that every training value precedes every validation target, preventing leakage.

    Samples whose targets span the cutoff are labelled 'gap'.
    """
    cutoff = find_split_boundary(samples, ["target_start", *key_cols], fraction)[
        "target_start"
    ]
    label = when(col("target_start") >= cutoff, "valid").when(
        col("target_end") < cutoff, "train"
    )
    return samples.withColumn("split", label.otherwise("gap"))


def _nulls_last(order_by: Sequence[str]) -> tuple[dict[str, Column], list[str]]:
    """Return the null indicator columns to add, and a sort order that uses them to put nulls last."""
    null_flags = {f"_{name}_is_null": col(name).isNull() for name in order_by}
    return null_flags, [
        name for pair in zip(null_flags, order_by, strict=True) for name in pair
    ]


def _split_label(is_train: Column) -> Column:
    return when(is_train, "train").otherwise("valid")
