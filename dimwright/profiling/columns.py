"""Exact table and column profiles. Every broadcast DataFrame has one row per profiled column."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr, length

from dimwright.functions.sql import (
    Sql,
    array,
    literal,
    map_lookup,
    explode_structs,
    record,
)
from dimwright.functions.text import as_text, value_pattern
from dimwright.model.dimension import DimensionSpec
from dimwright.model.schema import Field, TableSchema


class Dataset(NamedTuple):
    """A table involved in a load, with the timestamp column used to measure its freshness."""

    schema: TableSchema
    rows: DataFrame
    role: str
    time_column: str | None
    database_name: str = "warehouse"
    schema_name: str = "default"


def profile_datasets(datasets: Sequence[Dataset]) -> DataFrame:
    """Return each table's role, size and latest timestamp."""
    profile_dfs = (
        dataset.rows.selectExpr(
            f"{literal(dataset.schema.name)} AS table_name",
            f"{literal(dataset.database_name)} AS database_name",
            f"{literal(dataset.schema_name)} AS schema_name",
            f"{literal(dataset.role)} AS dataset_type",
            "count(*) AS row_count",
            f"{len(dataset.rows.columns)} AS column_count",
            f"max(CAST({dataset.time_column or 'NULL'} AS TIMESTAMP_NTZ)) AS latest_time",
            f"{literal(dataset.schema.description)} AS description",
        )
        for dataset in datasets
    )
    return reduce(DataFrame.union, profile_dfs)


def value_counts(df: DataFrame, schema: TableSchema) -> DataFrame:
    """Count occurrences of each non-null value per column, using one scan and one shuffle."""
    string_values = array(as_text(field.name, field.data_type) for field in schema)
    return (
        df.selectExpr(f"posexplode({string_values}) AS (position, value)")
        .filter("value IS NOT NULL")
        .groupBy(expr("position + 1 AS column_number"), "value")
        .agg(count("*").alias("value_count"))
    )


def _compute_column_stats(
    df: DataFrame, schema: TableSchema, counts_df: DataFrame
) -> DataFrame:
    """Return one row per column with its null count, distinct count, range and maximum length.

    String statistics come from the distinct values. Numbers and dates sort differently as strings,
    so their min and max come from a second scan of only those columns.
    """

    def typed_agg_expr(agg_func: str, field: Field) -> Sql:
        agg_expr = f"{agg_func}({field.name})"
        return (
            "CAST(NULL AS STRING)"
            if field.is_text
            else as_text(agg_expr, field.data_type)
        )

    typed_stats_df = df.selectExpr(
        explode_structs(
            record(
                column_number=literal(position),
                column_name=literal(field.name),
                table_rows="count(*)",
                typed_min=typed_agg_expr("min", field),
                typed_max=typed_agg_expr("max", field),
            )
            for position, field in enumerate(schema, start=1)
        )
    )
    text_stats_df = counts_df.groupBy("column_number").agg(
        F.sum("value_count").alias("filled"),
        count("*").alias("different"),
        F.min("value").alias("text_min"),
        F.max("value").alias("text_max"),
        F.max(length("value")).alias("max_length"),
    )
    return typed_stats_df.join(
        broadcast(text_stats_df), "column_number", "left"
    ).selectExpr(
        "column_number",
        "column_name",
        "filled",
        "table_rows - coalesce(filled, 0) AS null_count",
        "coalesce(different, 0) AS distinct_count",
        "filled <=> different AS is_unique",
        "coalesce(typed_min, text_min) AS min_value",
        "coalesce(typed_max, text_max) AS max_value",
        "max_length",
    )


def profile_columns(
    df: DataFrame,
    schema: TableSchema,
    spec: DimensionSpec | None = None,
    counts_df: DataFrame | None = None,
) -> DataFrame:
    """Return each column's definition, null count, exact distinct count and minimum as a sample.

    If the table is the target of ``spec``, each column's role is included. Pass materialized
    ``value_counts`` as ``counts_df`` to save a scan.
    """

    def field_metadata_expr(getter: Callable[[Field], object]) -> Sql:
        return map_lookup(
            "column_name", {field.name: getter(field) for field in schema}
        )

    role_expr = (
        field_metadata_expr(lambda field: spec.role(field.name).value)
        if spec
        else "NULL"
    )
    counts_df = value_counts(df, schema) if counts_df is None else counts_df
    return _compute_column_stats(df, schema, counts_df).selectExpr(
        f"{literal(schema.name)} AS table_name",
        "column_name",
        "column_number",
        f"{field_metadata_expr(lambda field: field.type_text)} AS data_type",
        f"{field_metadata_expr(lambda field: field.required)} AS is_required",
        f"CAST({field_metadata_expr(lambda field: field.default_text)} AS STRING) AS default_value",
        f"CAST({role_expr} AS STRING) AS column_type",
        "null_count",
        "distinct_count",
        "is_unique",
        "min_value AS sample_value",
    )


def profile_domains(
    df: DataFrame,
    schema: TableSchema,
    top_n: int = 10,
    counts_df: DataFrame | None = None,
) -> DataFrame:
    """Return each column's ``top_n`` most frequent values, with its range and maximum length."""
    counts_df = value_counts(df, schema) if counts_df is None else counts_df
    # This filter depends on the counts, so both uses of counts_df share one shuffle.
    stats_df = _compute_column_stats(df, schema, counts_df).filter("filled > 0")
    # Spark also applies the rank limit before the window shuffle, so no task gets a whole column.
    rank_expr = "row_number() OVER (PARTITION BY column_number ORDER BY value_count DESC, value)"
    return (
        counts_df.selectExpr("*", f"{rank_expr} AS value_rank")
        .filter(col("value_rank") <= top_n)
        .join(broadcast(stats_df), "column_number")
        .selectExpr(
            "column_name",
            "value_rank",
            "value AS common_value",
            "value_count",
            "min_value",
            "max_value",
            "max_length",
        )
    )


def profile_value_patterns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return string format patterns, each with its share of non-null rows and an example."""
    patterns_df = (
        df.unpivot([], list(columns), "column_name", "value")
        .filter("value IS NOT NULL")
        .groupBy("column_name", expr(f"{value_pattern('value')} AS value_pattern"))
        .agg(count("*").alias("row_count"), F.min("value").alias("example_value"))
    )
    totals_df = df.selectExpr(
        explode_structs(
            record(column_name=literal(name), filled=f"count({name})")
            for name in columns
        )
    )
    return patterns_df.join(broadcast(totals_df), "column_name").selectExpr(
        "column_name",
        "value_pattern",
        "row_count",
        "row_count / filled AS row_share",
        "example_value",
    )
