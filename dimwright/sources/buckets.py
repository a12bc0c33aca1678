"""Read and write bucketed Parquet folders.

Spark supports bucketing only through its catalog, so a folder is temporarily registered as an
external table while writing it or planning a scan. No persistent metastore is required.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from dimwright.functions.sql import literal
from dimwright.sources.filesystem import HadoopFolder


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"dimwright_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def write_bucketed(
    df: DataFrame,
    folder: str,
    bucket_key: str,
    num_buckets: int,
    sort_by: Sequence[str],
) -> None:
    """Write a DataFrame already partitioned by ``bucket_key``, producing one file per bucket."""
    location = HadoopFolder(df.sparkSession, folder).qualified()
    writer = df.write.bucketBy(num_buckets, bucket_key).sortBy(*sort_by, bucket_key)
    with _temp_table_name(df.sparkSession) as table_name:
        writer.saveAsTable(table_name, format="parquet", path=location)


def read_bucketed(
    spark: SparkSession,
    folder: str,
    struct: StructType,
    bucket_key: str,
    num_buckets: int,
) -> DataFrame:
    """Read a folder as a bucketed table so that joins on ``bucket_key`` avoid shuffling it."""
    columns_ddl = ", ".join(
        f"{field.name} {field.dataType.simpleString()}" for field in struct
    )
    location = HadoopFolder(spark, folder).qualified()
    with _temp_table_name(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({columns_ddl}) USING parquet"
            f" CLUSTERED BY ({bucket_key}) INTO {num_buckets} BUCKETS LOCATION {literal(location)}"
        )
        return spark.table(table_name)
