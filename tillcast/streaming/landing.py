"""Prepare input tables for Spark's file stream source, so that every row is delivered exactly once.

A folder of Parquet files is append-only and is streamed directly. A single file, a CSV table or a folder of uploads
can be modified in place, so their new rows are identified by id and copied to a landing folder.
"""

import math
import time
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, zeroifnull

from tillcast.errors import raise_if_not_empty
from tillcast.operators.ordering import compute_load_boundaries
from tillcast.session import get_cpu_bound_partition_count
from tillcast.sources.folders import Folder

_MIN_FILE_ROWS = 30_000
_LISTING_SCHEMA = "file_path string, file_size bigint"


def require_append_only_files(rows: DataFrame, state_folder: Folder) -> None:
    """Save a table's file listing, and raise ``DataError`` if a file was removed or changed since the last call.

    The file source would treat a rewritten table's rows as new, and would not detect a file replaced in place.
    """
    files = rows.select("_metadata.file_path", "_metadata.file_size").distinct()
    version = state_folder.count_published()
    current = (state_folder / f"files-{version % 2}").write_parquet(files)
    if version:
        previous = (state_folder / f"files-{(version - 1) % 2}").read_parquet(
            _LISTING_SCHEMA
        )
        raise_if_not_empty(
            previous.subtract(current),
            "streamed files were removed or rewritten; use a new output folder",
        )
    (state_folder / f"{version}.json").publish_json(None)


def land_new_rows(rows: DataFrame, id_col: str, landing: Folder, batches: int) -> int:
    """Copy rows whose ``id_col`` is not yet in ``landing`` to a new subfolder, split into ``batches`` in id order.

    Returns the number of files per batch. Any files that an interrupted run finished copying count as landed.
    """
    if landing.find("*/*.parquet"):
        landed_ids = (landing / "*").read_parquet(rows.select(id_col).schema)
        rows = rows.join(
            landed_ids, rows[id_col].eqNullSafe(landed_ids[id_col]), "left_anti"
        )
    row_count = rows.count()
    if not row_count:
        return 1
    files_per_batch = min(
        math.ceil(row_count / batches / _MIN_FILE_ROWS),
        get_cpu_bound_partition_count(rows.sparkSession),
    )
    batch_index = sum(
        [
            (col(id_col) > bound).cast("int")
            for bound in compute_load_boundaries(rows, id_col, batches)[:-1]
        ],
        lit(0),
    )
    partition_id = zeroifnull(batch_index) * files_per_batch + pmod(
        F.hash(id_col), lit(files_per_batch)
    )
    run_folder = landing / uuid.uuid4().hex
    run_folder.write_parquet(
        rows.repartitionById(batches * files_per_batch, partition_id)
    )

    # The file source processes files in order of modification time.
    for mtime_ms, file in enumerate(
        run_folder.find("*.parquet"), time.time_ns() // 1_000_000
    ):
        file.set_modified(mtime_ms)
    return files_per_batch
