"""Base classes for streaming jobs: checkpointing, state store settings and exactly-once writes."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from dimwright.model.schema import TableSchema
from dimwright.session import temporary_settings
from dimwright.sources.filesystem import HadoopFolder
from dimwright.sources.scratch import scratch_scope
from dimwright.sources.stored import StoredTable

# These jobs accept arbitrarily late data, so their state has one entry per key and never expires.
# RocksDB keeps it on disk rather than on the heap, and checkpoints only what a batch changed.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# On local disks, Spark's default checkpoint file manager spawns several processes per file.
_LOCAL_DEFAULTS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    )
}
_QUERY_ID = "sql.streaming.queryId"


class BatchId(NamedTuple):
    """Identifies a query's micro-batch. The query ID is checkpointed and survives restarts."""

    stream: str
    number: int

    @property
    def mark(self) -> dict[str, int]:
        """The progress marker to commit together with the batch's rows."""
        return {f"stream {self.stream}": self.number}

    def is_in(self, table: StoredTable) -> bool:
        """Return whether this batch has already been committed to ``table``."""
        return table.current().marks.get(f"stream {self.stream}", -1) >= self.number


class StreamingJob(ABC):
    """A resumable streaming job that stores its checkpoint and output under one root folder."""

    INPUT: TableSchema
    """The columns required in the input stream."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/")

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's current output."""

    @abstractmethod
    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        """Apply the job's transformations and configure its sink."""

    def start(
        self,
        stream: DataFrame,
        trigger: Mapping[str, Any] | None = None,
        partitions: int | None = None,
    ) -> StreamingQuery:
        """Start the job. By default it stops after processing all available input.

        ``partitions`` sets the number of state partitions and cannot change after the first start.
        It defaults to the session's shuffle partition count.
        """
        is_local = HadoopFolder(self.spark, self.root).qualified().startswith("file:")
        defaults = _STATE_DEFAULTS | (_LOCAL_DEFAULTS if is_local else {})
        settings = {
            key: self.spark.conf.get(key, value) for key, value in defaults.items()
        }
        if partitions is not None:
            settings["spark.sql.shuffle.partitions"] = str(partitions)
        writer = self._writer(stream).trigger(**(trigger or {"availableNow": True}))
        with temporary_settings(self.spark, settings):
            return writer.start(checkpointLocation=f"{self.root}/checkpoint")

    def catch_up(self, stream: DataFrame, partitions: int | None = None) -> DataFrame:
        """Process all available input and return the result."""
        self.start(stream, partitions=partitions).awaitTermination()
        return self.read()


class TableJob(StreamingJob):
    """A streaming job that applies each micro-batch to ``table`` exactly once."""

    table: StoredTable

    @abstractmethod
    def _changes(self, stream: DataFrame) -> DataFrame:
        """Transform the input stream into the rows that each batch emits in update mode."""

    @abstractmethod
    def _apply(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        """Commit one batch of changes to ``table``, together with its progress marker."""

    def read(self) -> DataFrame:
        return self.table.read()

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        return (
            self._changes(stream)
            .writeStream.outputMode("update")
            .foreachBatch(self._apply_once)
        )

    def _apply_once(self, batch_df: DataFrame, batch_number: int) -> None:
        batch_id = BatchId(
            self.spark.sparkContext.getLocalProperty(_QUERY_ID), batch_number
        )
        if batch_id.is_in(self.table):
            # The job stopped between commit and checkpoint. Consume the batch to update the state.
            batch_df.write.format("noop").mode("append").save()
            return
        with scratch_scope(self.spark):
            self._apply(batch_df, batch_id)
