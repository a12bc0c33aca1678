"""Test helpers for building small tables and comparing results."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Mapping
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from dimwright.model.schema import TableSchema


def make_arrow_table(schema: TableSchema, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the given schema, filling omitted columns with nulls."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema.struct))


def make_df(
    spark: SparkSession, schema: TableSchema, rows: Iterable[Mapping]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows), schema.struct)


def make_df_from_tuples(
    spark: SparkSession, schema_ddl: str, rows: Iterable[tuple]
) -> DataFrame:
    """Build a DataFrame from tuples and a DDL schema string."""
    struct = spark.createDataFrame([], schema_ddl).schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def write_tables(
    data_dir: Path, tables: Mapping[TableSchema, Iterable[Mapping]]
) -> str:
    """Write each table as a Parquet file in ``data_dir`` and return the directory path."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for schema, rows in tables.items():
        pq.write_table(
            make_arrow_table(schema, rows), data_dir / f"{schema.name}.parquet"
        )
    return str(data_dir)


def read_stored_rows(data_dir: str, schema: TableSchema) -> list[dict]:
    return pq.read_table(f"{data_dir}/{schema.name}.parquet").to_pylist()


def collect_dicts(df: DataFrame) -> list[dict]:
    return [row.asDict(recursive=True) for row in df.collect()]


def index_by_key(df: DataFrame, key: str) -> dict:
    rows = collect_dicts(df)
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows), f"{key} repeats"
    return rows_by_key


def _to_comparable(value):
    if isinstance(value, float):
        return float(f"{value:.7g}")
    if isinstance(value, Mapping):
        return tuple(map(_to_comparable, value.values()))
    if isinstance(value, (list, tuple)):
        return tuple(map(_to_comparable, value))
    return value


def assert_rows_equal(actual: DataFrame, expected: Iterable) -> None:
    """Assert that rows match, ignoring order. Expected rows are tuples or dicts in column order."""
    actual_counts, expected_counts = (
        Counter(map(_to_comparable, rows)) for rows in (actual.collect(), expected)
    )
    unexpected = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert not (
        unexpected or missing
    ), f"surplus {unexpected[:3]}\nmissing {missing[:3]}"


def run_duckdb(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(
    actual: DataFrame, data_dir: str, sql: str, *, whole: bool = True
) -> None:
    """Assert that rows match DuckDB's. With ``whole=False``, the SQL may select a column subset."""
    expected = run_duckdb(data_dir, sql)
    if whole:
        assert actual.columns == expected.column_names
    assert_rows_equal(actual.select(*expected.column_names), expected.to_pylist())


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
