"""Quality checks for a load's tables. Each returns a small report with a ``passed`` column."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, lit

from dimwright.functions.comparison import normalize_key
from dimwright.functions.sql import Sql, literal, map_lookup, explode_structs, record
from dimwright.model.control import FAILED, STARTED
from dimwright.model.dimension import DimensionSpec
from dimwright.operators.constraints import count_nulls


class CheckedColumn(NamedTuple):
    """A column to check, with its DataFrame and the table name to show in the report."""

    table_name: str
    rows: DataFrame
    column_name: str


def check_row_counts(
    source_df: DataFrame,
    staging_df: DataFrame,
    dimension_df: DataFrame,
    spec: DimensionSpec,
) -> DataFrame:
    """Reconcile source, staging and dimension counts in one row, using one shuffle of their keys.

    The check passes if staging and source have equal row counts and every staged key was loaded.
    The dimension may be larger, because its rows are never deleted.
    """
    tables = {"source": source_df, "staging": staging_df, "dimension": dimension_df}
    key_dfs = (
        df.select(spec.match_key().alias("id"), lit(index).alias("origin"))
        for index, df in enumerate(tables.values())
    )

    def sum_or_zero(count_expr: Sql) -> Sql:
        return f"coalesce(sum({count_expr}), 0)"

    return (
        reduce(DataFrame.union, key_dfs)
        .groupBy("id")
        .agg(
            *(
                expr(f"count_if(origin = {index}) AS {name}")
                for index, name in enumerate(tables)
            )
        )
        .selectExpr(
            *(f"{sum_or_zero(name)} AS {name}_rows" for name in tables),
            f"{sum_or_zero('IF(staging = 0, source, 0)')} AS source_not_staged",
            f"{sum_or_zero('IF(dimension = 0, staging, 0)')} AS staged_not_loaded",
            f"{sum_or_zero('IF(staging = 0, dimension, 0)')} AS dimension_only",
        )
        .withColumn(
            "passed", expr("source_rows = staging_rows AND staged_not_loaded = 0")
        )
    )


def check_duplicates(keys: Sequence[CheckedColumn]) -> DataFrame:
    """Count duplicated values in each key column. Strings are normalized and nulls are ignored."""

    def select_key_values(index: int, key: CheckedColumn) -> DataFrame:
        key_expr = normalize_key(
            key.column_name, key.rows.schema[key.column_name].dataType
        )
        non_null_df = key.rows.filter(f"{key.column_name} IS NOT NULL")
        return non_null_df.selectExpr(
            f"{index} AS origin", f"CAST({key_expr} AS STRING) AS value"
        )

    def build_summary_struct(index: int, key: CheckedColumn) -> Sql:
        return record(
            table_name=literal(key.table_name),
            column_name=literal(key.column_name),
            distinct_values=f"count_if(origin = {index})",
            repeated_values=f"count_if(origin = {index} AND copies > 1)",
            surplus_rows=f"coalesce(sum(IF(origin = {index}, copies - 1, 0)), 0)",
        )

    return (
        reduce(
            DataFrame.union,
            (select_key_values(*indexed_key) for indexed_key in enumerate(keys)),
        )
        .groupBy("origin", "value")
        .agg(count("*").alias("copies"))
        .selectExpr(
            explode_structs(
                build_summary_struct(*indexed_key) for indexed_key in enumerate(keys)
            )
        )
        .withColumn("passed", col("repeated_values") == 0)
    )


def never_null_columns(spec: DimensionSpec) -> dict[str, str]:
    """Map each non-nullable dimension column to its reason: 'required' or 'derived'."""
    derived_reasons = {
        rule.name: "derived" for rule in spec.derivations if rule.never_null
    }
    return derived_reasons | dict.fromkeys(spec.target.required, "required")


def check_nulls(
    table_name: str, df: DataFrame, reasons: Mapping[str, str]
) -> DataFrame:
    """Count nulls in each column of ``reasons``, which maps columns to why they are non-nullable."""
    return count_nulls(df, list(reasons)).selectExpr(
        f"{literal(table_name)} AS table_name",
        "column_name",
        f"{map_lookup('column_name', reasons)} AS reason",
        "row_count",
        "null_count",
        "null_count = 0 AS passed",
    )


def check_transformations(
    dimension_df: DataFrame, spec: DimensionSpec, as_of: datetime
) -> DataFrame:
    """Count the stored values of each derived column that do not match its rule.

    A mismatched value that was correct at load time is only stale; ``mismatches_at_load`` counts
    the values that were already incorrect when written.
    """
    summary_expr = explode_structs(
        record(
            column_name=literal(rule.name),
            rows_checked="count(*)",
            mismatches=f"count_if({rule.mismatch(as_of)})",
            mismatches_at_load=f"count_if({rule.mismatch(spec.load_stamp)})",
            example_key=f"min(IF({rule.mismatch(as_of)}, {spec.surrogate_key}, NULL))",
        )
        for rule in spec.derivations
    )
    return dimension_df.selectExpr(summary_expr).withColumn(
        "passed", expr("mismatches = 0")
    )


def check_audit(log_df: DataFrame, connections_df: DataFrame) -> DataFrame:
    """Count failed and unfinished steps per connection and procedure."""
    step_stats_df = log_df.groupBy("config_id", "procedure_name").agg(
        count("*").alias("step_count"),
        expr(f"count_if(status = '{FAILED}') AS failed_steps"),
        expr(f"count_if(status = '{STARTED}') AS open_steps"),
        expr(f"max(IF(status = '{FAILED}', start_time, NULL)) AS last_failure"),
    )
    connection_names_df = connections_df.select("config_id", "connection_name")
    return step_stats_df.join(connection_names_df, "config_id", "left").selectExpr(
        "config_id",
        "procedure_name",
        "connection_name",
        "step_count",
        "failed_steps",
        "open_steps",
        "last_failure",
        "failed_steps + open_steps = 0 AS passed",
    )


def check_data_quality(
    df: DataFrame, violation_conditions: Mapping[str, Sql], id_column: str
) -> DataFrame:
    """Count the values matching each column's violation condition, with an example row's ID.

    Nulls are neither checked nor counted.
    """

    def build_summary_struct(name: str, condition: Sql) -> Sql:
        is_violation = f"{name} IS NOT NULL AND ({condition})"
        return record(
            column_name=literal(name),
            rows_checked=f"count({name})",
            violations=f"count_if({is_violation})",
            example_id=f"min(IF({is_violation}, {id_column}, NULL))",
        )

    summary_expr = explode_structs(
        build_summary_struct(*rule) for rule in violation_conditions.items()
    )
    return df.selectExpr(summary_expr).withColumn("passed", expr("violations = 0"))
