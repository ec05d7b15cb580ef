"""Read and write web archives as seekable Zstandard bundles.

An archive is a folder. ``bundles/`` holds ``.warc.zst`` files, in which records are grouped into independent frames
(see ``seekable``). ``index/`` is a Parquet table that maps each record id to its bundle, its frame and its offset
within that frame, so fetching a record reads only one frame.

Each task attempt writes uniquely named bundles, and only the index determines which of them belong to the archive.
Spark commits the index, so a failed or retried task can leave an orphaned file but never an incorrect record.
"""

import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import batched, chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, floor, length, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillcast.llm.batches import limit_arrow_batch_size
from tillcast.llm.frames import content_digest, null_to_empty
from tillcast.llm.lookups import join_lookup
from tillcast.llm.seekable import FrameReader, FrameWriter
from tillcast.llm.warc_records import (
    RESPONSE,
    REVISIT,
    Capture,
    format_record,
    parse_record,
)
from tillcast.session import get_cpu_bound_partition_count
from tillcast.sources.folders import Folder

INDEX_SCHEMA = "record_id string, page_id bigint, record_type string, bundle string, frame int, offset int, length int"
RECORD_SCHEMA = (
    "record_id string, page_id bigint, url string, record_type string, refers_to bigint, refers_to_record string, "
    "payload_bytes bigint, payload_digest string"
)

_ROWS_PER_BATCH = 256

# Number of consecutive frames in a bundle that are assigned to the same read task.
_FRAMES_PER_READ = 32


@dataclass(frozen=True)
class ArchiveLayout:
    """Rollover sizes for frames (uncompressed bytes) and bundles (compressed bytes), and the compression level."""

    frame_bytes: int = 1 << 18
    bundle_bytes: int = 1 << 30
    level: int = 3


def write_archive(
    pages: DataFrame,
    archive: Folder,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    layout: ArchiveLayout = ArchiveLayout(),
) -> None:
    """Write one record per row of ``page_id``, ``url`` and ``html``. The folder must not already contain an archive.

    The payload is the UTF-8 encoded HTML, or empty if null. Payloads of at least ``min_revisit_bytes`` are
    deduplicated: the first row by ``page_id`` (nulls last) and ``url`` becomes the response, and the rest become
    revisits. Fully duplicated rows produce identical records. A missing URL is written as ``about:blank``. Other
    columns are ignored.
    """
    page_id = col("page_id").cast("bigint")
    rows = pages.select(
        struct(
            page_id.isNull().alias("unnumbered"), page_id.alias("page_id"), "url"
        ).alias("capture"),
        null_to_empty("html").cast("binary").alias("payload"),
        content_digest("html").alias("content"),
    )
    duplicates = (
        rows.where(length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.min("capture").alias("original"), count("*").alias("copies"))
        .where("copies > 1")
    )
    with_original = join_lookup(rows, duplicates.drop("copies"), "content", "left")
    records = with_original.select(
        "capture", "payload", coalesce("original", "capture").alias("original")
    )

    bundles_uri = (archive / "bundles").uri()
    schema = to_arrow_schema(StructType.fromDDL(INDEX_SCHEMA))
    warc_date = (
        f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _as_batches(
            _write_bundles(_as_rows(batches), bundles_uri, warc_date, layout), schema
        )

    limit_arrow_batch_size()
    records.mapInArrow(write_partition, INDEX_SCHEMA).write.parquet(
        (archive / "index").path
    )


def read_index(archive: Folder) -> DataFrame:
    return (archive / "index").read_parquet(INDEX_SCHEMA)


def read_records(
    archive: Folder, entries: DataFrame | None = None, with_payload: bool = True
) -> DataFrame:
    """Read the records for the given index ``entries`` (all by default), loading only the frames that contain them.

    Each response is verified against its digest. A revisit has a null ``payload`` but the original's size and digest.
    """
    entries = read_index(archive) if entries is None else entries
    spark_schema = StructType.fromDDL(
        f"{RECORD_SCHEMA}, payload binary" if with_payload else RECORD_SCHEMA
    )
    bundles_uri = (archive / "bundles").uri()
    arrow_schema = to_arrow_schema(spark_schema)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _as_batches(_read_bundles(_as_rows(batches), bundles_uri), arrow_schema)

    return (
        entries.select("bundle", "frame", "offset", "length")
        .repartition(
            get_cpu_bound_partition_count(archive.spark),
            "bundle",
            floor(col("frame") / _FRAMES_PER_READ),
        )
        .sortWithinPartitions("bundle", "frame")
        .mapInArrow(read_partition, spark_schema)
    )


def fetch_records(archive: Folder, record_ids: DataFrame) -> DataFrame:
    """Look up records by ``record_id``. Unknown ids are ignored."""
    return read_records(
        archive,
        read_index(archive).join(record_ids.select("record_id"), "record_id", "semi"),
    )


def restore_pages(archive: Folder) -> DataFrame:
    """Return the archived ``page_id``, ``url`` and ``html``, resolving each revisit to its response's payload."""
    index = read_index(archive)
    responses = read_records(archive, index.where(col("record_type") == RESPONSE))
    revisits = read_records(
        archive, index.where(col("record_type") == REVISIT), with_payload=False
    )
    revisits = revisits.select(
        "page_id", "url", col("refers_to_record").alias("record_id")
    )
    originals = read_records(
        archive, index.join(revisits, "record_id", "semi").dropDuplicates(["record_id"])
    )
    resolved = revisits.join(originals.select("record_id", "payload"), "record_id")
    page_cols = ["page_id", "url", col("payload").cast("string").alias("html")]
    return responses.select(page_cols).unionByName(resolved.select(page_cols))


def _write_bundles(
    rows: Iterator[dict], bundles_uri: str, warc_date: str, layout: ArchiveLayout
) -> Iterator[dict]:
    """Write a partition's records and yield their index entries, starting a new bundle at the size limit."""
    fs, path = FileSystem.from_uri(bundles_uri)
    for first_row in rows:
        fs.create_dir(path)
        bundle = f"{uuid.uuid4().hex}.warc.zst"
        with fs.open_output_stream(f"{path}/{bundle}", compression=None) as sink:
            writer = FrameWriter(sink, layout.frame_bytes, layout.level)
            for row in chain([first_row], rows):
                capture, original = (
                    Capture(row[key]["page_id"], row[key]["url"])
                    for key in ("capture", "original")
                )
                record_id, record = format_record(
                    capture, row["payload"], original, warc_date
                )
                frame_index, offset = writer.append(record)
                yield {
                    "record_id": record_id,
                    "page_id": capture.page_id,
                    "record_type": RESPONSE if capture == original else REVISIT,
                    "bundle": bundle,
                    "frame": frame_index,
                    "offset": offset,
                    "length": len(record),
                }
                if writer.written >= layout.bundle_bytes:
                    break
            writer.finish()


def _read_bundles(entries: Iterator[dict], bundles_uri: str) -> Iterator[dict]:
    """Yield the parsed record for each index entry. Entries must be sorted by bundle and frame."""
    fs, path = FileSystem.from_uri(bundles_uri)
    for bundle, bundle_entries in groupby(entries, itemgetter("bundle")):
        with fs.open_input_file(f"{path}/{bundle}") as source:
            reader = FrameReader(source)
            for frame_index, frame_entries in groupby(
                bundle_entries, itemgetter("frame")
            ):
                frame = reader.frame(frame_index)
                for entry in frame_entries:
                    yield parse_record(
                        frame[entry["offset"] : entry["offset"] + entry["length"]]
                    )


def _as_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_BATCH):
            yield from batch.slice(start, _ROWS_PER_BATCH).to_pylist()


def _as_batches(rows: Iterable[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    return (
        pa.RecordBatch.from_pylist(list(batch), schema)
        for batch in batched(rows, _ROWS_PER_BATCH)
    )
