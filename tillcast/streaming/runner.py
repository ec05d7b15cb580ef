"""Run streaming queries that write to stored tables with exactly-once semantics."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillcast.schemas import INPUT_TABLES
from tillcast.sources.folders import Folder
from tillcast.sources.stages import StageTracker
from tillcast.sources.store import Store, Table
from tillcast.sources.tables import locate_table, read_table
from tillcast.streaming.landing import land_new_rows, require_append_only_files

CATCH_UP_BATCHES = 3


@dataclass(frozen=True)
class StreamJob:
    """Updates ``tables`` from a stream of the input table ``source``. ``apply`` commits one load per micro-batch.

    Spark does not prune a batch's columns based on what ``apply`` uses, so a job that needs only a subset lists them in
    ``columns``.
    """

    source: str
    tables: Sequence[Table]
    apply: Callable[[Store, DataFrame], None]
    columns: Sequence[str] = ("*",)

    def store(self, out: Folder) -> Store:
        """Open the job's store at its latest commit."""
        return Store(out / "tables", self.tables)

    def start(
        self,
        landing: Folder,
        out: Folder,
        files_per_batch: int | None = None,
        **trigger
    ) -> StreamingQuery:
        """Stream the Parquet files in ``landing``. Restarting with the same ``out`` resumes from the checkpoint.

        ``trigger`` is passed to Spark; by default the query stops once all available data is processed.
        """

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            store = self.store(out)
            # Skip committed batches: Spark replays a batch if it stopped between our commit and its own.
            if batch_id >= store.loads:
                self.apply(store, batch)

        # By default Spark ignores files over a week older than the newest, but late data must not be dropped.
        reader = out.spark.readStream.schema(INPUT_TABLES[self.source]).option(
            "maxFileAge", "36500d"
        )
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        rows = reader.parquet(landing.path).select(*self.columns)
        writer = rows.writeStream.option("checkpointLocation", (out / "progress").path)
        return (
            writer.foreachBatch(process_batch)
            .trigger(**(trigger or {"availableNow": True}))
            .start()
        )

    def catch_up(
        self, data_dir: str, out: Folder, batches: int = CATCH_UP_BATCHES
    ) -> Store:
        """Run one streaming query over all source rows not yet processed for this output folder."""
        source = locate_table(out.spark, data_dir, self.source)
        rows = read_table(out.spark, data_dir, self.source)
        is_parquet_folder = source.path.endswith(".parquet") and not source.is_file()
        # The ingestion mode is fixed per output folder: switching would reprocess the same rows under new file names.
        if StageTracker(out, self.source).run("in_place", lambda: is_parquet_folder):
            require_append_only_files(rows, out / "source_files")
            self.start(
                source, out, max(1, len(rows.inputFiles()) // batches)
            ).awaitTermination()
        else:
            landing, id_col = out / "landing", rows.columns[0]
            projected_rows = rows.select(
                *dict.fromkeys([id_col, *rows.select(*self.columns).columns])
            )
            files_per_batch = land_new_rows(projected_rows, id_col, landing, batches)
            if landing.exists():
                self.start(landing / "*", out, files_per_batch).awaitTermination()
        return self.store(out)
