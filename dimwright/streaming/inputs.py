"""Streaming sources backed by Parquet files."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructField, StructType

from dimwright.model.schema import TableSchema
from dimwright.sources.tables import read_table, require_columns, table_path
from dimwright.streaming.job import StreamingJob

FILES_PER_BATCH = 1000


def read_file_stream(
    spark: SparkSession,
    folder: str,
    schema: TableSchema,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream Parquet files from a folder using the declared schema.

    Raises ``MissingColumnError`` if an existing file is missing a column.
    """
    names = require_columns(
        spark.read.schema(schema.struct).parquet(str(folder)), schema
    )
    file_schema = StructType(
        [StructField(name, f.data_type) for name, f in zip(names, schema)]
    )
    reader = spark.readStream.schema(file_schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(str(folder)).toDF(*schema.names)


class _FileSplitJob(StreamingJob):
    """Copies each input file exactly once, splitting it into files of at most ``rows`` rows."""

    def __init__(
        self, spark: SparkSession, root: str, schema: TableSchema, rows: int
    ) -> None:
        super().__init__(spark, root)
        self.folder = f"{self.root}/files"
        self._struct = schema.struct
        self._options = {"path": self.folder, "maxRecordsPerFile": rows}

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.format("parquet").options(**self._options)

    def read(self) -> DataFrame:
        return self.spark.read.schema(self._struct).parquet(self.folder)


def replay_table(
    spark: SparkSession,
    data_dir: str,
    schema: TableSchema,
    staging_dir: str,
    batches: int,
) -> DataFrame:
    """Replay a stored table as a stream. Each call picks up files added since the previous call.

    A micro-batch consists of whole files. To get roughly ``batches`` batches from any table, new
    files are first split under ``staging_dir``, without a shuffle and with only ``schema`` columns.
    If ``batches`` is 0, nothing is copied and the files are streamed in place.
    """
    # Spark streams only directories and globs, but a table may be one file. A glob matches either.
    path = table_path(data_dir, schema)
    source_stream = read_file_stream(spark, f"{path[:-1]}[{path[-1]}]", schema)
    if not batches:
        return source_stream
    row_count = read_table(spark, data_dir, schema).count()
    split_job = _FileSplitJob(spark, staging_dir, schema, ceil(row_count / batches))
    max_files = ceil(len(split_job.catch_up(source_stream).inputFiles()) / batches)
    return read_file_stream(
        spark, split_job.folder, schema, min(max_files, FILES_PER_BATCH) or 1
    )
