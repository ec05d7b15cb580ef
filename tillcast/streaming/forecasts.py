"""Streaming jobs that incrementally update forecast features and forecasts.

State is bounded to a fixed number of counts per series, regardless of how long a stream runs.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType

from tillcast.models.network import Network
from tillcast.operators.counts import merge_latest_counts, sales_by_item_day
from tillcast.operators.daily_features import (
    CALENDAR_FEATURES,
    MIN_HISTORY_DAYS,
    HISTORY_FEATURES,
    MEANS,
    build_next_day_rows,
    collect_recent_item_days,
)
from tillcast.operators.sequences import (
    INTRADAY_INPUTS,
    build_next_bins_inputs,
    recent_bins,
)
from tillcast.operators.till_lines import filter_timestamped_lines
from tillcast.schemas import (
    BIGINT,
    DATE,
    DOUBLE,
    FLOATS,
    INT,
    SHOP_KEY,
    SHOP_ITEM_KEY,
    WALL_CLOCK,
    struct_of,
)
from tillcast.sources.folders import resolve_output_folder
from tillcast.sources.store import Store, Table
from tillcast.sources.tables import read_table
from tillcast.streaming.runner import CATCH_UP_BATCHES, StreamJob

_RECENT_BINS_TYPE = ArrayType(struct_of(bin_start=WALL_CLOCK, sales=BIGINT))
_RECENT_DAYS_TYPE = ArrayType(struct_of(sale_date=DATE, sales=BIGINT))

RECENT_DAYS = Table(
    "recent_days",
    struct_of(shop_id=BIGINT, item_id=BIGINT, recent=_RECENT_DAYS_TYPE),
    SHOP_ITEM_KEY,
)
NEXT_DAY_ROWS = Table(
    "next_day_features",
    struct_of(
        shop_id=BIGINT,
        item_id=BIGINT,
        forecast_date=DATE,
        **dict.fromkeys(HISTORY_FEATURES, DOUBLE),
        **dict.fromkeys(CALENDAR_FEATURES, INT),
        **{f"aligned_mean_{n}": DOUBLE for n in MEANS},
    ),
    SHOP_ITEM_KEY,
)

RECENT_BINS = Table(
    "recent_bins", struct_of(shop_id=BIGINT, recent=_RECENT_BINS_TYPE), SHOP_KEY
)
FORECASTS = Table(
    "forecasts",
    struct_of(
        shop_id=BIGINT,
        last_bin=WALL_CLOCK,
        x=FLOATS,
        pred_1=DOUBLE,
        pred_2=DOUBLE,
        pred_3=DOUBLE,
    ),
    SHOP_KEY,
)


def _update_next_day_rows(store: Store, fact: DataFrame) -> None:
    merge = partial(merge_latest_counts, period="sale_date", length=MIN_HISTORY_DAYS)
    updated_series = store.fold(
        RECENT_DAYS, collect_recent_item_days(sales_by_item_day(fact)), merge
    )
    store.write(NEXT_DAY_ROWS, build_next_day_rows(updated_series))
    store.commit()


NEXT_DAY_STREAM = StreamJob(
    "sales_history",
    [RECENT_DAYS, NEXT_DAY_ROWS],
    _update_next_day_rows,
    columns=[*SHOP_ITEM_KEY, "date_time"],
)


def build_intraday_forecast_stream(network: Network) -> StreamJob:
    """Build a stream that scores the latest twelve bin totals of every shop in each micro-batch."""

    def update_forecasts(store: Store, lines: DataFrame) -> None:
        merge = partial(merge_latest_counts, period="bin_start", length=INTRADAY_INPUTS)
        updated_series = store.fold(
            RECENT_BINS, recent_bins(filter_timestamped_lines(lines)), merge
        )
        store.write(
            FORECASTS, network.score_in_columns(build_next_bins_inputs(updated_series))
        )
        store.commit()

    return StreamJob(
        "till_lines",
        [RECENT_BINS, FORECASTS],
        update_forecasts,
        columns=["shop_id", "date_time"],
    )


def stream_next_day_features(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    batches: int = CATCH_UP_BATCHES,
) -> DataFrame:
    """Incrementally update the features for the next-day forecast.

    The result equals ``next_day_features`` over all fact rows processed so far. A late-arriving row can increase an
    earlier count, add a date between existing ones or give a series enough history to be included.
    """
    out = resolve_output_folder(spark, out_dir, "stream_next_day_features")
    return NEXT_DAY_STREAM.catch_up(data_dir, out, batches).read(NEXT_DAY_ROWS)


def stream_intraday_forecast(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    batches: int = CATCH_UP_BATCHES,
) -> DataFrame:
    """Maintain a live forecast of each shop's next three ten-minute totals.

    Returns one row per shop with at least twelve bins: the latest twelve by sale time as ``x``, and the saved
    'intraday_gru' model's predictions for them. Only shops with new lines are rescored.
    """
    job = build_intraday_forecast_stream(
        Network.from_table(read_table(spark, data_dir, "rnn_weights"), "intraday_gru")
    )
    return job.catch_up(
        data_dir,
        resolve_output_folder(spark, out_dir, "stream_intraday_forecast"),
        batches,
    ).read(FORECASTS)
