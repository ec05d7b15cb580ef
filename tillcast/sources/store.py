"""Parquet tables that are updated by incremental loads.

A load writes only its changed rows, to ``<table>/load-<n>``, and then publishes one commit file for all its tables.
Readers see committed loads only, so an interrupted load is never visible and can simply be retried. The commit lists
the *parts* of each table: the folders that hold its rows, oldest first.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_set,
    desc,
    lit,
    pmod,
    rank,
    to_date,
    unix_date,
    xxhash64,
)
from pyspark.sql.types import StructType

from tillcast.schemas import BOOLEAN, INT, extend_schema
from tillcast.session import create_small_dataframe
from tillcast.sources.folders import COMPACT_PARQUET, Folder

# Above this many parts, the newest are compacted into one, which bounds the changes that are merged on read.
MAX_PARTS = 32

# Compaction skips a part this many times larger than all newer ones combined, so small loads rarely rewrite history.
_COMPACTION_RATIO = 8

# Number of bucket folders per part for tables that set ``bucket_by``. Existing tables depend on this value.
NUM_BUCKETS = 16

# Maximum number of distinct hashes that a lookup on a ``scattered`` table broadcasts.
_DAY_MARKS = 1 << 21

_METADATA_COLUMNS = {"_load": INT, "_deleted": BOOLEAN, "_day": INT}


@dataclass(frozen=True)
class Table:
    """Definition of a stored table. A load's rows replace all earlier rows with the same non-null ``key``.

    A table without a key is append-only. The remaining options speed up lookups and never affect results:

    - ``time``: a date or timestamp key column. Lookups of recent keys skip the data of older days.
    - ``serial``: a numeric key column that mostly increases among rows sharing the rest of the key. Values below the
      lowest one requested are filtered out on read.
    - ``bucket_by``: a key column to hash-partition the rows by, so that a lookup reads only its keys' buckets.
    - ``scattered``: whether lookups span the whole history. If so, rows that match no lookup key on ``bucket_by`` and
      day are filtered out before the shuffle.
    """

    name: str
    schema: StructType
    key: Sequence[str] = ()
    time: str | None = None
    serial: str | None = None
    bucket_by: str | None = None
    scattered: bool = False

    def owner(self) -> Column:
        return col(self.bucket_by).cast(self.schema[self.bucket_by].dataType)

    def bucket(self) -> Column:
        return pmod(xxhash64(self.owner()), lit(NUM_BUCKETS))

    def day(self) -> Column:
        return unix_date(to_date(self.time)) if self.time else lit(0)


class Store:
    """A group of tables in one folder that are committed atomically. Supports only one writer at a time."""

    def __init__(self, folder: Folder, tables: Sequence[Table]):
        self._folder, self._tables = folder, tables
        self.loads = (folder / "_commits").count_published()
        self._last_commit = (
            self._commit_file(self.loads - 1).read_json()
            if self.loads
            else {"notes": {}, "parts": {}}
        )

    def write(
        self,
        table: Table,
        rows: DataFrame,
        deleted: Column | None = None,
        in_bulk: bool = False,
    ) -> DataFrame:
        """Write the pending load's rows for ``table`` and return them.

        Rows where ``deleted`` is true are tombstones: they delete earlier rows with the same key. Every load must write
        each of the store's tables once, even if it has no rows. Set ``in_bulk`` when the input partitions are already
        large and balanced, to write them without shuffling by bucket.
        """
        rows_with_metadata = rows.select(
            *table.schema.names,
            lit(self.loads).alias("_load"),
            (lit(False) if deleted is None else deleted).alias("_deleted"),
            table.day().alias("_day"),
        )
        self._write_part(
            table, _load_partition_name(self.loads), rows_with_metadata, in_bulk
        )
        return self._scan(table, [_load_partition_name(self.loads)]).drop(
            *_METADATA_COLUMNS
        )

    def stage(self, name: str, rows: DataFrame) -> DataFrame:
        """Materialise an intermediate result of the pending load in a staging table. The next load overwrites it."""
        return (self._folder / f"staging/{name}").write_parquet(rows)

    def fold(
        self, table: Table, updates: DataFrame, merge: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Upsert ``updates`` (one row per key), using ``merge`` to combine each with the existing row for its key."""
        if not self.loads:
            return self.write(table, updates)
        # Staging gives Spark size statistics, so a small load is looked up without shuffling the stored table.
        updates = self.stage(table.name, updates)
        existing = self.read(table, matching=updates.select(*table.key))
        return self.write(table, merge(updates.unionByName(existing)))

    def commit(self, **notes) -> None:
        """Commit the pending load, saving ``notes`` as metadata for the next one."""
        new_part = _load_partition_name(self.loads)
        parts = {
            table.name: self._compact(table, [*self._parts(table), new_part])
            for table in self._tables
        }
        manifest = {"notes": notes, "parts": parts}
        self._commit_file(self.loads).publish_json(manifest)
        self.loads, self._last_commit = self.loads + 1, manifest

    def notes(self) -> dict:
        """Return the metadata saved with the last commit."""
        return self._last_commit["notes"]

    def read(self, table: Table, matching: DataFrame | None = None) -> DataFrame:
        """Read the committed rows, optionally filtered to the full or partial keys in ``matching``.

        A lookup by ``serial`` writes a small staging table for the pending load, so only the writer may use it.
        """
        if matching is not None and not set(matching.columns) <= set(table.key):
            raise ValueError(
                f"{table.name} can be looked up by {list(table.key)}, not by {matching.columns}"
            )
        if not self.loads:
            return create_small_dataframe(self._folder.spark, [], table.schema)
        rows = (
            self._newest_rows(table, self._parts(table))
            if matching is None
            else self._look_up(table, matching)
        )
        return rows.filter(~col("_deleted")).select(*table.schema.names)

    def last_changes(self, table: Table) -> DataFrame:
        """Return the rows that the last committed load inserted or updated."""
        if not self.loads:
            return self.read(table)
        changes = self._scan(table, [_load_partition_name(self.loads - 1)])
        return changes.filter(~col("_deleted")).select(*table.schema.names)

    def _compact(self, table: Table, parts: list[str]) -> list[str]:
        """Return the parts to commit. If there are too many, first compact all but the large, older ones into one."""
        if len(parts) <= MAX_PARTS:
            return parts
        sizes = [self._part_folder(table, part).size() for part in parts]
        num_skipped = 0
        while num_skipped < len(parts) - 2 and sizes[
            num_skipped
        ] > _COMPACTION_RATIO * sum(sizes[num_skipped + 1 :]):
            num_skipped += 1
        rows = self._newest_rows(table, parts[num_skipped:])
        # Tombstones must be retained while an older part may still contain the deleted row.
        if not num_skipped:
            rows = rows.filter(~col("_deleted"))
        compacted_part = f"merged-{self.loads}"
        self._write_part(table, compacted_part, rows)
        return [*parts[:num_skipped], compacted_part]

    def _look_up(self, table: Table, keys: DataFrame) -> DataFrame:
        """Return the latest rows for ``keys``. The parts are pruned first, so only matching rows are deduplicated."""
        parts = self._parts(table)
        aggs = (
            {"buckets": collect_set(table.bucket())}
            if table.bucket_by in keys.columns
            else {}
        )
        if table.time in keys.columns:
            aggs |= {"days": array(F.min(table.day()), F.max(table.day()))}
        key_stats = (
            dict(zip(aggs, keys.agg(*aggs.values()).first(), strict=True))
            if aggs
            else {}
        )
        rows = self._scan(table, parts, key_stats.get("buckets"))
        if "days" in key_stats:
            # Literal bounds allow predicate pushdown against the Parquet statistics.
            rows = rows.filter(col("_day").between(*key_stats["days"]))
        if table.scattered and {table.bucket_by, table.time} <= set(keys.columns):
            # The modulus bounds the broadcast size. The join on the keys removes any false positives.
            day_hash = pmod(xxhash64(table.owner(), table.day()), lit(_DAY_MARKS))
            key_hashes = keys.select(day_hash.alias("_mark")).distinct()
            rows = rows.join(
                broadcast(key_hashes), day_hash == col("_mark"), "left_semi"
            )
        if table.serial in keys.columns:
            # The lower bounds have far fewer rows, so Spark can broadcast them even when it has to shuffle the keys.
            group_cols = keys.drop(table.serial).columns
            bounds = self.stage(
                f"{table.name}_lowest",
                keys.groupBy(group_cols).agg(F.min(table.serial).alias("_lowest")),
            )
            is_recent = [
                *[rows[name] == bounds[name] for name in group_cols],
                rows[table.serial] >= bounds["_lowest"],
            ]
            rows = rows.join(bounds, is_recent, "left_semi")
        rows = rows.join(keys, keys.columns, "left_semi")
        return _deduplicate_by_latest_load(rows, table) if len(parts) > 1 else rows

    def _newest_rows(self, table: Table, parts: Sequence[str]) -> DataFrame:
        """Return the latest rows for all keys. The oldest part, usually the largest, is anti-joined but not ranked."""
        if not table.key:
            return self._scan(table, parts)
        base_part, *delta_parts = parts
        rows = self._scan(table, [base_part])
        if not delta_parts:
            return rows
        changes = self._scan(table, delta_parts)
        unchanged = rows.join(changes, list(table.key), "left_anti")
        return unchanged.unionByName(
            _deduplicate_by_latest_load(changes, table)
            if len(delta_parts) > 1
            else changes
        )

    def _write_part(
        self, table: Table, part: str, rows: DataFrame, in_bulk: bool = False
    ) -> None:
        partition_cols = ["bucket"] if table.bucket_by else []
        if partition_cols:
            rows = rows.withColumn("bucket", table.bucket())
            # Rebalancing writes one file per small bucket and lets Spark split skewed buckets.
            rows = rows if in_bulk else rows.hint("rebalance", "bucket")
        writer = (
            rows.sortWithinPartitions(*partition_cols, "_day")
            .write.mode("overwrite")
            .partitionBy(*partition_cols)
        )
        writer.options(**COMPACT_PARQUET).parquet(self._part_folder(table, part).path)

    def _scan(
        self, table: Table, parts: Sequence[str], buckets: Sequence[int] | None = None
    ) -> DataFrame:
        folders, schema = [
            self._part_folder(table, part) for part in parts
        ], extend_schema(table.schema, **_METADATA_COLUMNS)
        if buckets is not None and len(buckets) < NUM_BUCKETS:
            bucket_glob = f"bucket={{{','.join(map(str, buckets))}}}"
            folders = [
                bucket for folder in folders for bucket in folder.find(bucket_glob)
            ]
        reader = self._folder.spark.read.schema(schema).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(*[folder.path for folder in folders])

    def _parts(self, table: Table) -> list[str]:
        return self._last_commit["parts"].get(table.name, [])

    def _part_folder(self, table: Table, part: str) -> Folder:
        return self._folder / f"{table.name}/{part}"

    def _commit_file(self, load_id: int) -> Folder:
        return self._folder / f"_commits/{load_id}.json"


def _load_partition_name(load_id: int) -> str:
    return f"load-{load_id}"


def _deduplicate_by_latest_load(rows: DataFrame, table: Table) -> DataFrame:
    load_rank = rank().over(Window.partitionBy(*table.key).orderBy(desc("_load")))
    return rows.withColumn("_age", load_rank).filter(col("_age") == 1).drop("_age")
