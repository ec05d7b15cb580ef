"""Distributed aggregation of the keyed vectors computed from training rows."""

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

Key = tuple[int, ...]
KeyedVectorFn = Callable[[Iterable[pa.RecordBatch]], Iterable[tuple[Key, np.ndarray]]]

# Up to this many values across all partial sums (32 MB), collecting to the driver is cheaper than a shuffle.
MAX_COLLECTED_VALUES = 1 << 22

# Above this many tasks, partial sums are merged in two stages, so that no reducer reads from every task.
MAX_REDUCER_FAN_IN = 64

_SCHEMA = "key array<bigint>, values binary"


def sum_by_key(
    df: DataFrame,
    num_partitions: int,
    vector_fn: KeyedVectorFn,
    length: int,
    finalize: Callable[[Key, np.ndarray], np.ndarray] | None = None,
) -> dict[Key, np.ndarray]:
    """Sum the vectors from ``vector_fn`` by key, optionally applying ``finalize`` to each total.

    ``df`` has ``num_partitions`` partitions, and ``length`` is the combined vector length of all keys. Each task
    pre-aggregates its own vectors. ``finalize`` runs where a sum is completed, so reducers send back only its result.
    """

    def deserialize(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[Key, np.ndarray]]:
        return (
            (tuple(row["key"]), np.frombuffer(row["values"]))
            for batch in batches
            for row in batch.to_pylist()
        )

    def sum_vectors(
        pairs: Iterable[tuple[Key, np.ndarray]], is_final: bool
    ) -> dict[Key, np.ndarray]:
        totals = {}
        for key, vector in pairs:
            totals[key] = totals[key] + vector if key in totals else vector
        return (
            {key: finalize(key, total) for key, total in totals.items()}
            if finalize and is_final
            else totals
        )

    def aggregate(
        table: DataFrame, extract_vectors: KeyedVectorFn, is_final: bool = False
    ) -> DataFrame:
        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            if totals := sum_vectors(extract_vectors(batches), is_final):
                values = [total.astype(float).tobytes() for total in totals.values()]
                yield pa.record_batch(
                    {
                        "key": pa.array(list(totals), pa.list_(pa.int64())),
                        "values": values,
                    }
                )

        return table.mapInArrow(sum_partition, _SCHEMA)

    sums = aggregate(df, vector_fn)
    if num_partitions * length <= MAX_COLLECTED_VALUES:
        return sum_vectors(deserialize(sums.toArrow().to_batches()), is_final=True)
    if num_partitions > MAX_REDUCER_FAN_IN:
        salted = sums.withColumn(
            "group", spark_partition_id() % math.isqrt(num_partitions)
        )
        sums = aggregate(
            salted.repartition(num_partitions, "key", "group"), deserialize
        )
    return dict(
        deserialize(
            aggregate(
                sums.repartition(num_partitions, "key"), deserialize, is_final=True
            )
            .toArrow()
            .to_batches()
        )
    )
