"""Base classes for streaming jobs.

A transaction may arrive months late and must still be counted, so no watermark could safely evict state. Spark also
disables adaptive query execution for stateful streams, which would leave a skewed account in one task. Jobs that work
per account or key therefore keep their state in warehouse tables rather than in Spark's state store. That state is
columnar, can be as large as the history, and is joined with the same skew handling as in batch jobs.

Each micro-batch commits under its own label and reads tables as they were before that label. A batch that is
replayed after a restart therefore retries only the writes that were not committed.
"""

from abc import ABC, abstractmethod
from dataclasses import dataclass
from itertools import groupby
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamReader, StreamingQuery
from pyspark.sql.types import StructType

from cardsieve.loading.validation import CheckedLines, Feed
from cardsieve.sources import files, scratch
from cardsieve.sources.feed_files import (
    require_distinct_load_positions,
    with_load_position,
)
from cardsieve.sources.lines import scan_lines
from cardsieve.sources.warehouse import Warehouse

# By default, `maxFileAge` makes Spark ignore files modified more than a week before the newest one.
_UNLIMITED_DURATION = "36500d"


@dataclass
class StreamJob(ABC):
    """Base class for jobs that stream files from `landing_folder` into `warehouse` tables."""

    name: ClassVar[str]
    output_mode: ClassVar[str] = "append"

    warehouse: Warehouse
    landing_folder: str
    max_files_per_batch: int | None = None

    @abstractmethod
    def source(self) -> DataFrame:
        """Return the streaming DataFrame to process."""

    @abstractmethod
    def process(self, batch_df: DataFrame, label: str) -> None:
        """Write one micro-batch to the tables. Must be idempotent for a given label."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's output table."""

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the query, resuming from its checkpoint.

        Triggers every `interval`, such as "5 minutes". Without one, processes all available data and stops.
        """
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.source()
            .writeStream.foreachBatch(self._process_numbered)
            .outputMode(self.output_mode)
            .option("checkpointLocation", self._checkpoint_folder())
            .trigger(**trigger)
            .start()
        )

    def catch_up(self) -> None:
        """Process all files that have arrived since the last run, then stop."""
        self.start().awaitTermination()
        spark = self.warehouse.spark
        if not files.find(spark, self._checkpoint_folder(), "commits/*"):
            # No files have arrived yet. Process an empty batch so readers find empty tables rather than missing ones.
            self.process(
                spark.range(0).to(self.source().schema.toNullable()),
                f"{self.name}-empty",
            )

    def _checkpoint_folder(self) -> str:
        return self.warehouse.path(f"checkpoints/{self.name}")

    def _reader(self) -> DataStreamReader:
        reader = self.warehouse.spark.readStream.option(
            "maxFileAge", _UNLIMITED_DURATION
        )
        return (
            reader.option("maxFilesPerTrigger", self.max_files_per_batch)
            if self.max_files_per_batch
            else reader
        )

    def _parquet_stream(self, schema: StructType, directory: str) -> DataFrame:
        return self._reader().schema(schema).parquet(directory)

    def _process_numbered(self, batch_df: DataFrame, batch_id: int) -> None:
        # The query ID is tied to the checkpoint, so a fresh start cannot be mistaken for a replay.
        query_id = self.warehouse.spark.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with scratch.scope(self.warehouse.spark):
            self.process(batch_df, f"{self.name}-{query_id}-{batch_id}")


@dataclass
class FeedStream(StreamJob):
    """Base class for jobs that stream a feed's raw text files.

    Spark batches files by modification time, which is unrelated to load order. The stream therefore only lists
    the new files, which are then read in `file_id` order, `max_files_per_batch` at a time. A file that reuses an
    earlier file's ID fails the job. Keep the same batch size when restarting after a failure, since the
    incomplete batch must be split the same way as before.
    """

    feed: ClassVar[Feed]

    @abstractmethod
    def process_lines(self, checked_lines: CheckedLines, label: str) -> None:
        """Write the lines of one batch of files to the tables. Must be idempotent for a given label."""

    def source(self) -> DataFrame:
        binary_file_schema = (
            "path string, modificationTime timestamp, length long, content binary"
        )
        reader = self.warehouse.spark.readStream.format("binaryFile").schema(
            binary_file_schema
        )
        reader = reader.options(
            maxFileAge=_UNLIMITED_DURATION, recursiveFileLookup=True
        )
        return reader.load(files.literal(self.landing_folder)).selectExpr(
            "path AS file_path"
        )

    def process(self, batch_df: DataFrame, label: str) -> None:
        spark = self.warehouse.spark
        file_log = self.warehouse.append_table(f"streamed_files/{self.name}")
        new_files = with_load_position(batch_df)
        require_distinct_load_positions(
            new_files,
            new_files.union(file_log.read()) if file_log.exists() else new_files,
        )
        file_parts = sorted(
            file_log.append(new_files.coalesce(1), label)
            .select("file_id", "file_path")
            .collect()
        )
        file_groups = [
            [path for _, path in group]
            for _, group in groupby(file_parts, lambda part: part.file_id)
        ]
        batch_size = self.max_files_per_batch or len(file_groups) + 1
        for offset in range(0, max(len(file_groups), 1), batch_size):
            paths = [
                path
                for group in file_groups[offset : offset + batch_size]
                for path in group
            ]
            with scratch.scope(spark):
                self.process_lines(
                    self.feed.check_scanned(scan_lines(spark.read, paths)),
                    f"{label}-{offset}-{batch_size}",
                )
