"""Lag features, rolling means and forecast targets for ``sales``.

Offsets are row-based, not time-based. A rolling mean is null if any value in its window is missing.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql.functions import col, lag, lead

from tillcast.functions.values import row_mean
from tillcast.operators.series import Series


def add_history_features(
    counts: DataFrame,
    series: Series,
    lags: Sequence[int],
    window_sizes: Sequence[int] = (),
) -> DataFrame:
    """Add ``lag_k``, the sales k rows earlier, and ``roll_mean_n``, the mean sales over the previous n rows."""
    lagged, lag_columns = _add_lag_columns(
        counts, series, "sales", max([*lags, *window_sizes])
    )
    return lagged.select(
        *counts.columns,
        *[lag_columns[k - 1].cast("double").alias(f"lag_{k}") for k in lags],
        *[row_mean(lag_columns[:n]).alias(f"roll_mean_{n}") for n in window_sizes],
    )


def add_interleaved_means(
    counts: DataFrame, series: Series, window_sizes: Sequence[int]
) -> DataFrame:
    """Add ``roll_mean_n``, the mean of ``lag_1`` over the last n rows of a series with interleaved items."""
    lagged, lag_columns = _add_lag_columns(
        counts, series, "lag_1", max(window_sizes) - 1
    )
    values = [col("lag_1"), *lag_columns]
    return lagged.select(
        *counts.columns,
        *[row_mean(values[:n]).alias(f"roll_mean_{n}") for n in window_sizes],
    )


def add_target(df: DataFrame, series: Series, horizon: int) -> DataFrame:
    """Add ``target``, the sales ``horizon`` rows ahead, and drop rows where it is null."""
    labelled = series.with_columns(
        df,
        horizon,
        lambda window: {"target": lead("sales", horizon).over(window).cast("double")},
    )
    return labelled.filter(col("target").isNotNull())


def _add_lag_columns(
    df: DataFrame, series: Series, column: str, max_lag: int
) -> tuple[DataFrame, list[Column]]:
    """Add lags 1 to ``max_lag`` of ``column``. Averaging these is cheaper than one sliding window frame per mean."""
    offsets = {f"_earlier_{k}": k for k in range(1, max_lag + 1)}

    def build_lags(window: WindowSpec) -> dict[str, Column]:
        return {name: lag(column, k).over(window) for name, k in offsets.items()}

    return series.with_columns(df, max_lag, build_lags), [col(name) for name in offsets]
