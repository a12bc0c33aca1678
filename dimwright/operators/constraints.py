"""Database-style constraints that Parquet does not enforce: defaults, types, lengths and keys."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, isnotnull

from dimwright.functions.comparison import normalize_key
from dimwright.functions.parsing import TYPE_FORMATS, parse
from dimwright.functions.sql import (
    Sql,
    any_of,
    literal,
    explode_structs,
    record,
    values_where,
)
from dimwright.functions.text import longer_than
from dimwright.model.schema import Default, Field, TableSchema

_MAX_ERROR_EXAMPLES = 3


class ConstraintError(ValueError):
    """Raised when rows violate their table's constraints. No rows are published."""


class Violation(NamedTuple):
    """A kind of constraint violation on a column, with the SQL condition that detects it."""

    column: str
    kind: str
    condition: Sql


class ValidationResult(NamedTuple):
    """Input rows split into valid and invalid by schema validation."""

    sound: DataFrame
    """Valid rows, cast to their declared types."""
    faulty: DataFrame
    """Raw invalid rows, with ``violations``: (column_name, violation, raw_value) structs."""


def apply_defaults(df: DataFrame, schema: TableSchema, run_time: datetime) -> DataFrame:
    """Select the schema's columns, using defaults for missing columns. Existing nulls are kept."""
    input_columns = set(df.columns)

    def build_default_expr(field: Field) -> Sql:
        value = literal(
            run_time if field.default is Default.RUN_TIME else field.default
        )
        return f"CAST({value} AS {field.data_type.simpleString()}) AS {field.name}"

    return df.selectExpr(
        *(f.name if f.name in input_columns else build_default_expr(f) for f in schema)
    )


def value_violations(schema: TableSchema) -> list[Violation]:
    """Return the not-null and maximum-length checks for typed rows."""
    null_violations = [
        Violation(name, "null", f"{name} IS NULL") for name in schema.required
    ]
    return null_violations + [
        Violation(field.name, "too_long", longer_than(field.name, field.max_length))
        for field in schema
        if field.max_length is not None
    ]


def _parse_expressions(schema: TableSchema) -> dict[str, Sql]:
    return {f.name: parse(f.name, f.data_type) for f in schema if not f.is_text}


def _with_parsed(df: DataFrame, schema: TableSchema) -> DataFrame:
    """Add ``parsed``, a struct of the converted values.

    The struct is produced by a generator (``explode``) because Spark would inline a plain
    expression into every filter that references it, parsing each value several times.
    """
    return df.selectExpr(
        "*", f"explode(array({record(**_parse_expressions(schema))})) AS parsed"
    )


def _text_violations(schema: TableSchema) -> list[Violation]:
    """Return the value checks plus parse-failure checks for the output of ``_with_parsed``."""
    return value_violations(schema) + [
        Violation(
            field.name,
            TYPE_FORMATS[type(field.data_type)].violation,
            f"parsed.{field.name} IS NULL AND trim({field.name}) <> ''",
        )
        for field in schema
        if not field.is_text
    ]


def _is_invalid(schema: TableSchema) -> Sql:
    return any_of(violation.condition for violation in _text_violations(schema))


def with_invalid_flag(df: DataFrame, schema: TableSchema) -> DataFrame:
    """Add ``is_faulty``, which is true when a row of raw strings violates the schema."""
    flagged_df = _with_parsed(df, schema).withColumn(
        "is_faulty", F.expr(_is_invalid(schema))
    )
    return flagged_df.drop("parsed")


def cast_to_schema(df: DataFrame, schema: TableSchema) -> DataFrame:
    """Cast raw strings to the schema's types without validation. Text fields are unchanged."""
    return df.withColumns(
        {name: F.expr(expr) for name, expr in _parse_expressions(schema).items()}
    )


def conform_schema(df: DataFrame, schema: TableSchema) -> ValidationResult:
    """Validate and cast rows of raw strings to a schema. Extra columns pass through."""
    parsed_df = _with_parsed(df, schema)
    parse_exprs = _parse_expressions(schema)
    violations = values_where(
        (
            record(
                column_name=literal(column), violation=literal(kind), raw_value=column
            ),
            condition,
        )
        for column, kind, condition in _text_violations(schema)
    )
    valid_df = parsed_df.filter(f"NOT {_is_invalid(schema)}")
    invalid_df = parsed_df.filter(_is_invalid(schema))
    return ValidationResult(
        valid_df.selectExpr(
            *(f"parsed.{name}" if name in parse_exprs else name for name in df.columns)
        ),
        invalid_df.selectExpr(*df.columns, f"{violations} AS violations"),
    )


def find_duplicate_keys(
    df: DataFrame, key: str, row_id: str, within: Sequence[str] = ()
) -> DataFrame:
    """Return duplicate normalized keys per group, with raw variant counts and min and max row ids.

    Null keys are excluded because the not-null check covers them.
    """
    normalized_key = F.expr(normalize_key(key, df.schema[key].dataType)).alias(
        "loose_id"
    )
    return (
        df.filter(isnotnull(key))
        .groupBy(*within, normalized_key)
        .agg(
            count("*").alias("row_count"),
            count_distinct(key).alias("spellings"),
            F.min(row_id).alias(f"first_{row_id}"),
            F.max(row_id).alias(f"last_{row_id}"),
        )
        .filter("row_count > 1")
    )


def count_nulls(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per column with the total row count and null count, using a single scan."""
    count_structs = (
        record(
            column_name=literal(c),
            row_count="count(*)",
            null_count=f"count_if({c} IS NULL)",
        )
        for c in columns
    )
    return df.selectExpr(explode_structs(count_structs))


def violation_metrics(schema: TableSchema) -> dict[str, Column]:
    """Return aggregate expressions for the count of invalid typed rows and an example violation."""
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{column} is {kind.replace('_', ' ')}'"
        for column, kind, condition in value_violations(schema)
    )
    first_violation = (
        f"CASE {when_clauses} END" if when_clauses else "CAST(NULL AS STRING)"
    )
    return {
        "faulty_rows": F.expr(f"count({first_violation})"),
        "example_fault": F.expr(f"min({first_violation})"),
    }


def require_valid_rows(schema: TableSchema, metrics: Mapping[str, Any]) -> None:
    """Raise ``ConstraintError`` if ``violation_metrics`` reported any invalid rows."""
    if invalid_count := metrics["faulty_rows"]:
        raise ConstraintError(
            f"{schema.name} refused: {invalid_count} faulty rows; in one, {metrics['example_fault']}"
        )


def require_valid_keys(
    df: DataFrame, schema: TableSchema, case_sensitive: bool = False
) -> None:
    """Raise ``ConstraintError`` if a unique key has duplicates or a required column has nulls.

    Only those columns are read, and counts are partially aggregated before the shuffle, so a
    skewed extract in which every row has the same id fails as quickly as a valid one passes.
    """

    def build_check_struct(name: str, value: Sql) -> Sql:
        return record(name=literal(name), value=f"CAST({value} AS STRING)")

    key_checks = [
        (
            build_check_struct(
                name, normalize_key(name, schema[name].data_type, case_sensitive)
            ),
            f"{name} IS NOT NULL",
        )
        for name in schema.unique
    ]
    null_checks = [
        (build_check_struct(name, "NULL"), f"{name} IS NULL")
        for name in schema.required
    ]
    if not key_checks and not null_checks:
        return
    violations_df = (
        df.selectExpr(f"inline({values_where(key_checks + null_checks)})")
        .groupBy("name", "value")
        .agg(count("*").alias("copies"))
        .filter("value IS NULL OR copies > 1")
    )
    errors = [
        f"{name} is {'null' if value is None else repr(value)} in {row_count} rows"
        for name, value, row_count in violations_df.orderBy("name", "value").take(
            _MAX_ERROR_EXAMPLES
        )
    ]
    if errors:
        raise ConstraintError(f"{schema.name} refused: {'; '.join(errors)}")
