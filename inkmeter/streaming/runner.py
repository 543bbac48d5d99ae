"""Shared infrastructure for streaming jobs: file source, checkpointing and exactly-once updates."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from inkmeter.operators.filters import filter_sites
from inkmeter.session import is_local_mode, session_options
from inkmeter.settings import Settings
from inkmeter.sinks.folders import replacing_folder
from inkmeter.sinks.versions import VersionedTable
from inkmeter.sources.tables import Tables
from inkmeter.storage import exists, is_directory, create_scratch_dir

# Split a backlog into at least this many batches, so an interruption loses only part of the work.
BACKLOG_BATCHES = 3
MAX_FILES_PER_BATCH = 4000

# Small row groups let downstream reads split a staged file across multiple tasks.
STAGING_OPTIONS = {"compression": "zstd", "parquet.block.size": str(16 * 1024 * 1024)}

# Without a watermark, state outgrows the heap, so use the RocksDB state store.
STATE_OPTIONS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that persists all of its recovery state in ``output_dir``.

    The stream reads each file only once, so it ingests all sites. ``sites`` filters only the returned result.
    """

    tables: Tables
    output_dir: str
    every: timedelta | None = None
    sites: Sequence[str] | None = None

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        data_dir: str,
        settings: Settings,
        output_dir: str | None,
        every: timedelta | None,
    ) -> "StreamJob":
        return cls(
            Tables(spark, data_dir),
            output_dir or create_scratch_dir(spark, "stream"),
            every,
            settings.sites,
        )

    @property
    def spark(self) -> SparkSession:
        return self.tables.spark

    def table(
        self,
        schema: StructType,
        keys: Sequence[str] = (),
        day_column: str | None = None,
        name: str = "table",
    ) -> VersionedTable:
        return VersionedTable(
            self.spark, f"{self.output_dir}/{name}", schema, keys, day_column
        )

    def result(self, table: VersionedTable) -> DataFrame:
        return filter_sites(table.read(), self.sites)

    def read(self, name: str) -> DataFrame:
        """Read a table as a file stream with its declared schema.

        Directories are read in place, and new files are picked up as they land. Spark cannot stream a
        single-file table, so such a table is first split into part files, once.
        """
        static_df = self.tables.stored(name)
        source_path = self.tables.path(name)
        if not is_directory(self.spark, source_path):
            source_path = f"{self.output_dir}/parts"
            if not exists(self.spark, f"{source_path}/_SUCCESS"):
                rows_per_file = math.ceil(static_df.count() / BACKLOG_BATCHES)
                with replacing_folder(self.spark, source_path) as temp_dir:
                    static_df.write.option("maxRecordsPerFile", rows_per_file).parquet(
                        temp_dir
                    )
            static_df = self.spark.read.schema(static_df.schema).parquet(source_path)
        backlog_batch_size = max(1, len(static_df.inputFiles()) // BACKLOG_BATCHES)
        max_files = (
            MAX_FILES_PER_BATCH
            if self.every
            else min(backlog_batch_size, MAX_FILES_PER_BATCH)
        )
        stream = (
            self.spark.readStream.schema(static_df.schema)
            .option("maxFilesPerTrigger", max_files)
            .parquet(source_path)
        )
        return self.tables.declared(name, stream)

    @cached_property
    def _staging_dir(self) -> str:
        return create_scratch_dir(self.spark, "staged", self.output_dir)

    def stage(self, df: DataFrame, name: str) -> DataFrame:
        """Materialize an intermediate result to a per-run staging directory that the next batch overwrites.

        The result is read back in the caller's session, with adaptive query execution and accurate size statistics.
        """
        path = f"{self._staging_dir}/{name}"
        df.write.mode("overwrite").options(**STAGING_OPTIONS).parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def run(
        self, stream: DataFrame, process_batch: Callable[[DataFrame, int], None]
    ) -> None:
        """Call ``process_batch`` with each micro-batch of new or updated rows and its 1-based batch number.

        After an interruption, Spark replays the last batch with the same number.
        """
        trigger = (
            {"processingTime": f"{self.every.total_seconds()} seconds"}
            if self.every
            else {"availableNow": True}
        )
        writer = (
            stream.writeStream.outputMode("update")
            .foreachBatch(
                lambda batch_df, batch_id: process_batch(batch_df, batch_id + 1)
            )
            .option("checkpointLocation", f"{self.output_dir}/checkpoint")
            .trigger(**trigger)
        )
        with session_options(self.spark, {**STATE_OPTIONS, **self._state_partitions()}):
            query = writer.start()
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def run_into(
        self,
        table: VersionedTable,
        stream: DataFrame,
        merge_batch: Callable[[DataFrame, int], None],
    ) -> None:
        """Merge each batch exactly once. ``merge_batch`` must update ``table`` last, with the batch number as mark."""
        if table.mark() and not exists(self.spark, f"{self.output_dir}/checkpoint"):
            raise RuntimeError(
                f"{table.path} has been updated before, but its stream checkpoint is gone"
            )

        def process_batch(batch_df: DataFrame, batch_number: int) -> None:
            if batch_number <= (table.mark() or 0):
                # Already committed to the table, but the batch must still be consumed to update Spark's state store.
                batch_df.write.format("noop").mode("append").save()
            else:
                merge_batch(batch_df, batch_number)

        self.run(stream, process_batch)

    def _state_partitions(self) -> dict[str, str]:
        """Cap shuffle partitions at one per core in local mode. Each opens a state store, so more only add overhead."""
        if not is_local_mode(self.spark):
            return {}
        option = "spark.sql.shuffle.partitions"
        return {
            option: str(
                min(
                    int(self.spark.conf.get(option)),
                    self.spark.sparkContext.defaultParallelism,
                )
            )
        }
