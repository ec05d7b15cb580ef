"""Helpers for starting a Spark session, tuning parallelism and creating small DataFrames."""

import math
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MAX_CONCURRENT_ACTIONS = 8

# Target and maximum average rows per task for sort and count steps.
TASK_ROWS, MAX_TASK_ROWS = 250_000, 2_500_000

# Up to this many partitions, Spark writes rows directly to shuffle files. Above it, it buffers and may spill them.
_SHUFFLE_BYPASS_THRESHOLD = 200

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_SMALL_BATCH = "2m"


def start_session(
    app_name: str, master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session for the CLI. The jobs themselves accept any session."""
    builder = SparkSession.builder.appName(app_name).config(
        map={"spark.ui.enabled": "false", **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


def get_cpu_bound_partition_count(spark: SparkSession) -> int:
    """Return a partition count for CPU-bound steps, which size-based partitioning would run in too few tasks.

    A cluster may still be scaling up, so the count there is at least ``spark.sql.shuffle.partitions``.
    """
    cores = spark.sparkContext.defaultParallelism
    return (
        cores
        if is_local(spark)
        else max(cores, int(spark.conf.get("spark.sql.shuffle.partitions")))
    )


def estimate_partition_count(df: DataFrame) -> int:
    """Estimate a partition count from a stored table's row count, since rows are far larger in memory than on disk."""
    row_count = df.count()
    cores = df.sparkSession.sparkContext.defaultParallelism
    return max(
        cores,
        min(math.ceil(row_count / TASK_ROWS), _SHUFFLE_BYPASS_THRESHOLD),
        math.ceil(row_count / MAX_TASK_ROWS),
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in submission order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


@contextmanager
def small_arrow_batches(spark: SparkSession) -> Iterator[None]:
    """Temporarily use small Arrow batches, so Python can process one large row while Spark copies the next.

    With concurrent threads, only a thread that changed the setting restores it.
    """
    previous_batch_size = spark.conf.get(_BATCH_BYTES_SETTING)
    if previous_batch_size == _SMALL_BATCH:
        yield
        return
    spark.conf.set(_BATCH_BYTES_SETTING, _SMALL_BATCH)
    try:
        yield
    finally:
        spark.conf.set(_BATCH_BYTES_SETTING, previous_batch_size)


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[dict], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame, such as a model or its error curve. Uses Arrow so reads need no Python worker."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    df = spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(struct)), struct
    )
    return df.coalesce(1) if rows else df
