"""Path helpers for any Hadoop file system, and the shared folder that holds a run's intermediate tables."""

from __future__ import annotations

import json
import logging
import tempfile
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillcast.session import is_local, create_small_dataframe

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# For tables that only this library reads. Delta encoding stores IDs and timestamps in a fraction of the usual space.
COMPACT_PARQUET = {"compression": "zstd", "parquet.writer.version": "v2"}

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Folder:
    """A path accessible from every node in the cluster. ``folder / "name"`` returns a child path."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{str(self.path).rstrip('/')}/{name}")

    def exists(self) -> bool:
        fs, path = self._resolve()
        return fs.exists(path)

    def is_file(self) -> bool:
        fs, path = self._resolve()
        return fs.getFileStatus(path).isFile()

    def find(self, pattern: str) -> list[Folder]:
        """Return the paths inside this folder that match a glob pattern, sorted by name."""
        fs, path = (self / pattern)._resolve()
        return [
            Folder(self.spark, status.getPath().toString())
            for status in fs.globStatus(path) or ()
        ]

    def set_modified(self, mtime_ms: int) -> None:
        fs, path = self._resolve()
        fs.setTimes(path, mtime_ms, -1)

    def uri(self) -> str:
        """Return the fully qualified URI, including the scheme, for tasks that open files directly."""
        fs, path = self._resolve()
        return fs.makeQualified(path).toUri().toASCIIString()

    def require_apart_from(self, data_dir: str) -> None:
        """Raise if this is the input folder. Guards jobs whose outputs have the same names as input tables."""
        (fs, path), (input_fs, input_path) = (
            self._resolve(),
            Folder(self.spark, str(data_dir))._resolve(),
        )
        if fs.makeQualified(path).equals(input_fs.makeQualified(input_path)):
            raise ValueError(
                f"writing to {self.path} would overwrite input tables; choose another output folder"
            )

    def size(self) -> int:
        """Return the total size in bytes of all files under this path."""
        fs, path = self._resolve()
        return fs.getContentSummary(path).getLength()

    def signature(self) -> list:
        """Return the path, file count, size and modification time, used to detect table overwrites and appends."""
        fs, path = self._resolve()
        summary = fs.getContentSummary(path)
        status = fs.getFileStatus(path)
        return [
            status.getPath().toString(),
            summary.getFileCount(),
            summary.getLength(),
            status.getModificationTime(),
        ]

    def read_parquet(self, schema: StructType | str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path)

    def write_parquet(self, rows: DataFrame, **options: str) -> DataFrame:
        """Overwrite the table at this path and return a DataFrame that reads the written files."""
        rows.write.mode("overwrite").options(**options).parquet(self.path)
        return self.read_parquet(rows.schema)

    def write_rows(self, rows: Sequence[dict], schema: StructType | str) -> DataFrame:
        """Write a few in-memory rows, such as a model or its error curve, with ``write_parquet``."""
        return self.write_parquet(create_small_dataframe(self.spark, rows, schema))

    def read_json(self) -> Any:
        fs, path = self._resolve()
        stream = fs.open(path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def publish_json(self, value: Any) -> None:
        """Atomically create a small JSON file. The file must not already exist."""
        fs, path = self._resolve()
        temp_path = path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = fs.create(temp_path, False)
        try:
            stream.write(json.dumps(value).encode())
        finally:
            stream.close()
        if fs.exists(path) or not fs.rename(temp_path, path):
            raise FileExistsError(
                f"{self.path} was already published; is another job writing to this folder?"
            )

    def count_published(self) -> int:
        """Count the files committed by ``publish_json`` directly inside this folder."""
        fs, pattern = (self / "*.json")._resolve()
        return len(fs.globStatus(pattern) or ())

    def _resolve(self):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


def get_shared_folder(spark: SparkSession) -> Folder:
    """Return the configured checkpoint folder. Only local sessions fall back to a temporary folder if none is set."""
    sc = spark.sparkContext
    path = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if path is None:
        if not is_local(spark):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach."
            )
        path = tempfile.mkdtemp(prefix="tillcast-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path)
    return Folder(spark, path)


def resolve_output_folder(
    spark: SparkSession, out_dir: str | None, job_name: str
) -> Folder:
    """Return ``out_dir`` if given, otherwise a unique path for this job run inside the shared folder."""
    folder = (
        Folder(spark, str(out_dir))
        if out_dir
        else get_shared_folder(spark) / f"tillcast/{job_name}-{uuid.uuid4().hex}"
    )
    log.info("%s writes to %s", job_name, folder.path)
    return folder


def create_scratch_folder(spark: SparkSession) -> Folder:
    """Create an empty scratch folder inside the shared folder and mark it for deletion when the application exits."""
    scratch = get_shared_folder(spark) / f"tillcast/scratch-{uuid.uuid4().hex}"
    fs, path = scratch._resolve()
    fs.mkdirs(path)
    fs.deleteOnExit(path)
    return scratch


def materialize(rows: DataFrame, compact: bool = False) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table, so they are computed once and survive executor loss.

    Unlike a row-based checkpoint, the table supports column pruning and gives the planner accurate size statistics.
    ``compact`` trades a little time for much less storage, which suits large tables of IDs and timestamps.
    """
    return (create_scratch_folder(rows.sparkSession) / "rows").write_parquet(
        rows, **(COMPACT_PARQUET if compact else {})
    )


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared folder. Unlike ``materialize``, this preserves their partitioning."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()
