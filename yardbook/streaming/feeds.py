"""Feed readers and the base class for streaming jobs.

Rows can arrive weeks late and must never be dropped, so a watermark could never evict state.
State that grows with the feed is therefore kept in partitioned tables instead of Spark's state
store, and each micro-batch reads only the partitions it affects.
"""

from __future__ import annotations

import re
from abc import ABC, abstractmethod
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from yardbook.sources import files
from yardbook.sources.schemas import INPUT_TYPES
from yardbook.sources.stored_table import LoadBatch, StoredTable
from yardbook.sources.tables import STRICT_READ_OPTIONS, table_path

# A backlog is processed in micro-batches of up to this many files, each committed separately.
FILES_PER_BATCH = 10_000


def read_feed(
    spark: SparkSession, feed: str, path: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Open a Parquet file stream on ``path``, which can be a folder or a single file."""
    if files.exists(spark, path) and not files.is_folder(spark, path):
        # The file stream source requires a folder or a glob, so convert the file path to a glob.
        path = re.sub(r"(\w)$", r"[\1]", path)
    reader = spark.readStream.schema(INPUT_TYPES[feed])
    return reader.options(
        **STRICT_READ_OPTIONS, maxFilesPerTrigger=files_per_batch
    ).parquet(path)


@dataclass(frozen=True)
class FeedJob(ABC):
    """A streaming job that stores its checkpoint and tables under ``path``.

    Each table records its last committed batch, so a batch that Spark replays after a restart is
    applied exactly once per table.
    """

    spark: SparkSession
    path: str

    feeds: ClassVar[tuple[str, ...]] = ("plays",)
    output_mode: ClassVar[str] = "append"

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming transformation from one input stream per entry in ``feeds``."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, load: LoadBatch) -> None:
        """Write one micro-batch of the output of :meth:`prepare`."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output as of the last committed batch."""

    def table(
        self, name: str, partition_by: str = "season", rebalance: bool = True
    ) -> StoredTable:
        return StoredTable(
            self.spark, files.join(self.path, name), partition_by, rebalance
        )

    def feed_session(self) -> SparkSession:
        """Return the session used to read the feeds. The streaming query inherits its config."""
        return self.spark

    def open_feeds(
        self, data_dir: str, files_per_batch: int = FILES_PER_BATCH
    ) -> list[DataFrame]:
        paths = {feed: table_path(data_dir, feed) for feed in self.feeds}
        session = self.feed_session()
        return [
            read_feed(session, *feed_and_path, files_per_batch)
            for feed_and_path in paths.items()
        ]

    def start(self, *streams: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query, triggering every ``interval`` or with ``availableNow`` if omitted."""
        contents = set(files.list_names(self.spark, self.path))
        if contents and "checkpoint" not in contents:
            # Batch IDs would restart at 0, and the tables would skip the new batches as replays.
            raise FileNotFoundError(
                f"{self.path} has data but no checkpoint; use a new folder"
            )
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.prepare(*streams)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(
                lambda batch_df, batch_id: self.apply(
                    batch_df, LoadBatch("feed", batch_id)
                )
            )
            .option("checkpointLocation", files.join(self.path, "checkpoint"))
            .trigger(**trigger)
            .start()
        )

    def catch_up(
        self, data_dir: str, files_per_batch: int = FILES_PER_BATCH
    ) -> DataFrame:
        """Process the files added to ``data_dir`` since the last run and return the result."""
        self.start(*self.open_feeds(data_dir, files_per_batch)).awaitTermination()
        return self.result()
