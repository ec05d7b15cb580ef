"""Jobs that build sliding-window samples for the recurrent networks and create train/validation splits."""

from pyspark.sql import DataFrame, SparkSession

from tillcast.operators.sequences import (
    DAILY_SAMPLE_KEY,
    INTRADAY_SAMPLE_KEY,
    daily_samples,
    intraday_samples,
)
from tillcast.operators.splits import (
    DEFAULT_SEED,
    TRAIN_FRACTION,
    split_at_random,
    split_by_position,
    split_by_target_time,
)
from tillcast.sources.folders import materialize
from tillcast.sources.tables import read_fact


def tactical_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build training samples for the intraday network.

    Returns one row per shop and ``first_bin``: ``x`` holds twelve consecutive ten-minute totals and ``y`` the next
    three. Bins without sales are skipped, and each shop's latest bin is excluded because it may be incomplete.
    """
    return intraday_samples(read_fact(spark, data_dir)).select(
        *INTRADAY_SAMPLE_KEY, "sample_no", "x", "y"
    )


def strategic_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build training samples for the daily network.

    Returns one row per shop and ``first_date``: ``x`` holds the totals of thirty consecutive selling days and ``y`` the
    total of the next selling day, ``target_date``.
    """
    return daily_samples(read_fact(spark, data_dir)).select(
        *DAILY_SAMPLE_KEY, "target_date", "sample_no", "x", "y"
    )


def sequence_random_split(
    spark: SparkSession,
    data_dir: str,
    *,
    fraction: float = TRAIN_FRACTION,
    seed: int = DEFAULT_SEED
) -> DataFrame:
    """Randomly split the intraday samples into training and validation sets.

    Exactly ``fraction`` of all samples, rounded down, are 'train' and the rest 'valid'. The split is deterministic for
    a given ``seed``, regardless of input order or partitioning.
    """
    samples_df = materialize(
        intraday_samples(read_fact(spark, data_dir)).select(*INTRADAY_SAMPLE_KEY)
    )
    return split_at_random(samples_df, INTRADAY_SAMPLE_KEY, fraction, seed)


def sequence_time_split(
    spark: SparkSession, data_dir: str, *, fraction: float = TRAIN_FRACTION
) -> DataFrame:
    """Split the intraday samples by target time to prevent leakage from overlapping windows.

    The cutoff is the target time that ``fraction`` of the samples precede. Samples whose targets end before it are
    'train', those whose targets start at or after it are 'valid', and those whose targets span it are 'gap'.
    """
    samples_df = intraday_samples(read_fact(spark, data_dir)).select(
        *INTRADAY_SAMPLE_KEY, "target_start", "target_end"
    )
    return split_by_target_time(materialize(samples_df), INTRADAY_SAMPLE_KEY, fraction)


def chronological_split(
    spark: SparkSession, data_dir: str, *, fraction: float = TRAIN_FRACTION
) -> DataFrame:
    """Number sales chronologically across all shops and hold out the latest for validation.

    ``row_position`` is zero-based, ordered by timestamp, item and line number with nulls last. The first ``fraction``
    of the rows, rounded down, are 'train' and the rest 'valid', even if that separates rows from the same minute.
    """
    split_df = split_by_position(
        read_fact(spark, data_dir), ["date_time", "item_id", "line_no"], fraction
    )
    return split_df.select("line_no", "date_time", "row_position", "split")
