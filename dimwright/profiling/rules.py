"""Profile a dimension's mapping and derivation rules against actual data."""

from __future__ import annotations

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from dimwright.functions.comparison import differs_exactly
from dimwright.functions.derivations import Derivation
from dimwright.functions.sql import Sql, array, literal, explode_structs, record
from dimwright.functions.text import as_text
from dimwright.model.dimension import DimensionSpec, ColumnRole
from dimwright.operators.merge import (
    incoming,
    join_on_business_key,
    stored,
    with_derived,
)

DIRECT = "1:1 Direct"
TRANSFORMATION = "Transformation"
GENERATED = "System Generated"


class ColumnMapping(NamedTuple):
    """A human-readable source-to-target mapping for one dimension column."""

    mapping_type: str
    source_columns: list[str]
    rule: str
    null_handling: str


def column_mapping(spec: DimensionSpec, name: str) -> ColumnMapping:
    """Describe the mapping of one target column."""
    match spec.role(name):
        case ColumnRole.SURROGATE_KEY:
            return ColumnMapping(
                GENERATED, [], "The next free number, on insert", "Never null"
            )
        case ColumnRole.LOAD_STAMP:
            return ColumnMapping(
                GENERATED, [], "The run time, on insert and update", "Never null"
            )
        case ColumnRole.BUSINESS_KEY:
            return ColumnMapping(
                DIRECT, [name], "Copied on insert", "A null fails the extract"
            )
        case ColumnRole.DERIVED:
            rule = spec.derived[name]
            source_columns = [
                column for column in spec.staging.names if column in rule.inputs
            ]
            return ColumnMapping(
                TRANSFORMATION, source_columns, rule.rule, rule.null_handling
            )
        case ColumnRole.COPIED if name in spec.tracked:
            null_handling = (
                "Copied as null; a change between null and empty or 0 is no change"
            )
            return ColumnMapping(
                DIRECT, [name], "Copied; a change triggers an update", null_handling
            )
        case _:
            untracked_rule = (
                "Copied on insert, and when another column triggers an update"
            )
            return ColumnMapping(DIRECT, [name], untracked_rule, "Copied as null")


def profile_mapping(
    staging_df: DataFrame, dimension_df: DataFrame, spec: DimensionSpec, as_of: datetime
) -> DataFrame:
    """Return each target column's mapping and mismatch count against values computed from staging.

    The comparison is exact, so it includes differences the merge ignores, such as untracked changes.
    """

    def build_mapping_struct(position: int, name: str) -> Sql:
        mapping = column_mapping(spec, name)
        mismatch_count = f"count_if({differs_exactly(stored(name), incoming(name))})"
        return record(
            target_column=literal(name),
            mapping_number=literal(position),
            source_columns=literal(mapping.source_columns),
            mapping_type=literal(mapping.mapping_type),
            is_join_key=literal(name == spec.business_key),
            mapping_rule=literal(mapping.rule),
            null_handling=literal(mapping.null_handling),
            rows_compared="count(*)",
            disagreeing_rows=(
                "NULL" if mapping.mapping_type == GENERATED else mismatch_count
            ),
        )

    joined_df = join_on_business_key(
        dimension_df, with_derived(staging_df, spec, as_of), spec, "inner"
    )
    numbered_columns = enumerate(spec.target.names, start=1)
    return joined_df.selectExpr(
        explode_structs(build_mapping_struct(*column) for column in numbered_columns)
    )


def profile_transformations(
    staging_df: DataFrame, spec: DimensionSpec, as_of: datetime
) -> DataFrame:
    """Count rows per derivation case, using the row with the lowest business key as the example."""

    def build_case_struct(rule: Derivation) -> Sql:
        example = record(
            example_id=spec.business_key,
            example_inputs=array(
                as_text(name, spec.staging[name].data_type) for name in rule.inputs
            ),
            example_output=as_text(rule.sql(as_of), spec.target[rule.name].data_type),
        )
        return record(
            target_column=literal(rule.name),
            rule_case=rule.case(as_of),
            example=example,
        )

    return (
        staging_df.selectExpr(explode_structs(map(build_case_struct, spec.derivations)))
        .groupBy("target_column", "rule_case")
        .agg(count("*").alias("row_count"), F.min("example").alias("example"))
        .select("target_column", "rule_case", "row_count", "example.*")
    )
