"""Read Parquet tables using their declared schemas."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from dimwright.model.schema import TableSchema, upstream_name
from dimwright.sources.task_files import read_column_names

FOOTERS_WITHOUT_A_JOB = 32
"""Up to this many files, reading footers on the driver is faster than launching a Spark job."""


class MissingColumnError(ValueError):
    """A table is missing a declared column, which would otherwise be read and loaded as nulls."""


def table_path(data_dir: str, schema: TableSchema) -> str:
    """Return the path of a table's Parquet file or directory under ``data_dir``."""
    return f"{str(data_dir).rstrip('/')}/{schema.name}.parquet"


def read_table(spark: SparkSession, data_dir: str, schema: TableSchema) -> DataFrame:
    """Read a table from ``data_dir``. The explicit schema avoids a schema inference job."""
    return spark.read.schema(schema.struct).parquet(table_path(data_dir, schema))


def read_tables(
    spark: SparkSession, data_dir: str, *schemas: TableSchema
) -> list[DataFrame]:
    """Read multiple tables from ``data_dir``."""
    return [read_table(spark, data_dir, schema) for schema in schemas]


def resolve_column_names(
    columns: Sequence[str], schema: TableSchema
) -> tuple[str, ...]:
    """Find each schema column in ``columns`` by its declared or upstream name, ignoring case."""
    by_lower_name = {column.lower(): column for column in columns}
    resolved = {
        name: by_lower_name.get(name.lower())
        or by_lower_name.get(upstream_name(name).lower())
        for name in schema.names
    }
    if missing := [name for name, column in resolved.items() if column is None]:
        raise MissingColumnError(f"{schema.name} has no column {', '.join(missing)}")
    return tuple(resolved.values())


def select_schema_columns(rows: DataFrame, schema: TableSchema) -> DataFrame:
    """Select, rename and cast columns to match ``schema``. Fails if a column is missing."""
    upstream_names = {upstream_name(name).lower(): name for name in schema.names}
    renames = {
        c: upstream_names[c.lower()]
        for c in rows.columns
        if c.lower() in upstream_names
    }
    renames = {
        column: name for column, name in renames.items() if name not in rows.columns
    }
    return (rows.withColumnsRenamed(renames) if renames else rows).selectExpr(
        *(f"CAST({f.name} AS {f.data_type.simpleString()}) AS {f.name}" for f in schema)
    )


def _read_footer_columns(spark: SparkSession, uri: str) -> list[str]:
    def get_jvm_class(name: str):
        return getattr(spark._jvm, name)

    path = get_jvm_class("org.apache.hadoop.fs.Path")(
        get_jvm_class("java.net.URI")(uri)
    )
    reader = get_jvm_class("org.apache.parquet.hadoop.ParquetFileReader")
    schema = (
        reader.readFooter(spark._jsc.hadoopConfiguration(), path)
        .getFileMetaData()
        .getSchema()
    )
    return [schema.getFieldName(i) for i in range(schema.getFieldCount())]


def require_columns(files: DataFrame, schema: TableSchema) -> tuple[str, ...]:
    """Check that every input Parquet file has the declared columns and return their stored names.

    Spark infers the schema from a single file, so it misses columns dropped from later files.
    """
    spark = files.sparkSession
    uris = files.inputFiles()
    if len(uris) <= FOOTERS_WITHOUT_A_JOB:
        file_columns = [_read_footer_columns(spark, uri) for uri in uris]
    else:
        uris_df = spark.createDataFrame(pa.table({"uri": uris}))
        footers_df = uris_df.mapInArrow(read_column_names, "names array<string>")
        file_columns = [row.names for row in footers_df.distinct().collect()]
    partition_columns = [
        part.split("=")[0] for part in "".join(uris[:1]).split("/") if "=" in part
    ]
    variants = {
        resolve_column_names([*cols, *partition_columns], schema)
        for cols in file_columns
    }
    if len({tuple(map(str.lower, names)) for names in variants}) > 1:
        raise MissingColumnError(
            f"The files of {schema.name} do not name their columns alike"
        )
    return variants.pop() if variants else tuple(schema.names)


def require_declared_names(files: DataFrame, schema: TableSchema) -> None:
    """Validate columns like ``require_columns``, but reject upstream column names."""
    if [name.lower() for name in require_columns(files, schema)] != [
        *map(str.lower, schema.names)
    ]:
        raise MissingColumnError(
            f"{schema.name} must be stored under its declared column names"
        )


def read_complete(spark: SparkSession, path: str, schema: TableSchema) -> DataFrame:
    """Read upstream files and cast them to the declared types, or raise ``MissingColumnError``."""
    raw_df = spark.read.parquet(path)
    require_columns(raw_df, schema)
    return select_schema_columns(raw_df, schema)


def read_delivered(
    spark: SparkSession, data_dir: str, schema: TableSchema
) -> DataFrame:
    """Read a table like ``read_table``, but accept upstream names and fail on missing columns."""
    df = read_table(spark, data_dir, schema)
    if list(require_columns(df, schema)) == schema.names:
        return df
    return select_schema_columns(
        spark.read.parquet(table_path(data_dir, schema)), schema
    )


def create_empty_df(spark: SparkSession, struct: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so it can eliminate joins with it."""
    columns = (f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}" for f in struct)
    return spark.range(1).selectExpr(*columns).limit(0)
