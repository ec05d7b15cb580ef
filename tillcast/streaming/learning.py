"""Streaming job that incrementally trains the intraday network on the samples each micro-batch completes.

All bins are stored, along with the last trained version of every sample. Late-arriving lines are never dropped: the
samples that depend on their bins are rebuilt, and any that are new or changed are used for training.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, struct

from tillcast.models.kernels.cells import Adam
from tillcast.models.network import Network
from tillcast.models.network_training import (
    ADAM_STATE,
    INTRADAY_SCHEDULE,
    Schedule,
    load_state,
    run_epoch,
    shard_errors,
    sharded,
)
from tillcast.operators.counts import sales_by_bin, sum_counts
from tillcast.operators.rows import top_n_per_key
from tillcast.operators.sequences import (
    INTRADAY_INPUTS,
    INTRADAY_OUTPUTS,
    INTRADAY_SAMPLE_KEY,
    build_samples_from_bins,
)
from tillcast.operators.till_lines import filter_timestamped_lines
from tillcast.schemas import (
    BIGINT,
    DOUBLE,
    FLOATS,
    INT,
    RNN_WEIGHTS,
    SHOP_KEY,
    STRING,
    WALL_CLOCK,
    extend_schema,
    struct_of,
)
from tillcast.session import run_concurrently, create_small_dataframe
from tillcast.sources.folders import resolve_output_folder
from tillcast.sources.store import Store, Table
from tillcast.sources.tables import read_table
from tillcast.streaming.runner import CATCH_UP_BATCHES, StreamJob
from tillcast.streaming.sales import BINS

# A sample depends on this many bins after its first: its remaining bins, plus one that confirms they are complete.
_SAMPLE_LENGTH = INTRADAY_INPUTS + INTRADAY_OUTPUTS

TRAINED_SAMPLES = Table(
    "trained_samples",
    struct_of(shop_id=BIGINT, first_bin=WALL_CLOCK, x=FLOATS, y=FLOATS),
    key=INTRADAY_SAMPLE_KEY,
    time="first_bin",
    bucket_by="shop_id",
)
OPTIMISER_STATE = Table(
    "optimiser", extend_schema(ADAM_STATE, model_name=STRING), key=["model_name"]
)
VERSION_WEIGHTS = Table("rnn_weights", extend_schema(RNN_WEIGHTS, version=INT))
MODEL_VERSIONS = Table(
    "versions",
    struct_of(
        version=INT,
        samples=BIGINT,
        revised_samples=BIGINT,
        mse_before=DOUBLE,
        mse_after=DOUBLE,
    ),
)


def build_training_stream(
    network: Network, schedule: Schedule = INTRADAY_SCHEDULE
) -> StreamJob:
    """Build a stream that fine-tunes ``network`` and publishes one model version per micro-batch.

    Each version is trained for one epoch on the batch's new and revised samples.
    """
    network = network.in_single_precision()

    def train_on_batch(store: Store, lines: DataFrame) -> None:
        spark = lines.sparkSession
        version = store.loads + 1
        updated_bins = store.fold(
            BINS, sales_by_bin(filter_timestamped_lines(lines)), sum_counts
        )
        samples = store.stage(
            "samples", _get_new_and_revised_samples(store, updated_bins)
        )
        num_new, num_revised = samples.agg(
            count_if("is_new"), count_if(~col("is_new"))
        ).first()

        def train_and_evaluate() -> tuple[Adam, list[float | None]]:
            initial_state = (
                load_state(store.read(OPTIMISER_STATE))
                if store.loads
                else Adam.start(network.weights)
            )
            with sharded(samples, num_new + num_revised, schedule) as shards:
                final_state = run_epoch(
                    shards, network.architecture, initial_state, schedule, version
                )
                return final_state, shard_errors(
                    shards,
                    network.architecture,
                    initial_state.weights,
                    final_state.weights,
                )

        def write_versioned(table: Table, rows: list[dict]) -> None:
            store.write(
                table,
                create_small_dataframe(
                    spark, [{"version": version, **row} for row in rows], table.schema
                ),
            )

        (state, (mse_before, mse_after)), _ = run_concurrently(
            spark, train_and_evaluate, lambda: store.write(TRAINED_SAMPLES, samples)
        )
        sample_counts = {"samples": num_new, "revised_samples": num_revised}
        run_concurrently(
            spark,
            lambda: write_versioned(
                OPTIMISER_STATE, [{"model_name": network.name, **vars(state)}]
            ),
            lambda: write_versioned(
                VERSION_WEIGHTS, replace(network, weights=state.weights).tensor_rows()
            ),
            lambda: write_versioned(
                MODEL_VERSIONS,
                [{**sample_counts, "mse_before": mse_before, "mse_after": mse_after}],
            ),
        )
        store.commit()

    tables = [BINS, TRAINED_SAMPLES, OPTIMISER_STATE, VERSION_WEIGHTS, MODEL_VERSIONS]
    return StreamJob(
        "till_lines", tables, train_on_batch, columns=["shop_id", "date_time"]
    )


def _get_new_and_revised_samples(store: Store, updated_bins: DataFrame) -> DataFrame:
    """Return the samples that ``updated_bins`` complete (``is_new``) or change."""
    earliest_updates = updated_bins.groupBy("shop_id").agg(
        F.min("bin_start").alias("_earliest")
    )
    stored_bins = store.read(BINS, matching=earliest_updates.select("shop_id")).join(
        earliest_updates, "shop_id"
    )
    is_before = col("bin_start") < col("_earliest")
    lookback_bins = top_n_per_key(
        stored_bins.filter(is_before), SHOP_KEY, [desc("bin_start")], _SAMPLE_LENGTH
    ).drop("place")
    unchanged_bins = (
        stored_bins.filter(~is_before)
        .join(updated_bins, list(BINS.key), "left_anti")
        .unionByName(lookback_bins)
    )
    rebuilt = build_samples_from_bins(
        unchanged_bins.drop("_earliest").unionByName(updated_bins)
    )
    rebuilt = store.stage("rebuilt", rebuilt.select(*TRAINED_SAMPLES.schema.names))

    values = struct("x", "y")
    trained = store.read(TRAINED_SAMPLES, matching=rebuilt.select(*INTRADAY_SAMPLE_KEY))
    joined = rebuilt.join(
        trained.select(*INTRADAY_SAMPLE_KEY, values.alias("_trained")),
        list(INTRADAY_SAMPLE_KEY),
        "left",
    )
    has_changed = ~values.eqNullSafe(col("_trained"))
    return joined.filter(has_changed).select(
        *rebuilt.columns, col("_trained").isNull().alias("is_new")
    )


def stream_model_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    batches: int = CATCH_UP_BATCHES
) -> DataFrame:
    """Incrementally train the intraday network on till lines, publishing one model version per micro-batch.

    Returns one row per ``version``, counting the ``samples`` its batch completed and the ``revised_samples`` changed by
    late-arriving lines. ``mse_before`` is the previous version's error on both sets, so it measures the deployed model.
    ``mse_after`` is the new version's error on the same samples.
    """
    job = build_training_stream(
        Network.from_table(read_table(spark, data_dir, "rnn_weights"), "intraday_gru")
    )
    return job.catch_up(
        data_dir, resolve_output_folder(spark, out_dir, "stream_model_refresh"), batches
    ).read(MODEL_VERSIONS)
