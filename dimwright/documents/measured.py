"""Build a dimension's mapping document from its specification and table profiles.

An LLM that sees only a procedure's text has to guess row counts, samples and domains. Here they
are profiled from the data, and the documented rules are the same ones the load runs.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from dimwright.documents.layout import (
    HEADER,
    HEADER_KEYS,
    SECTION_BY_NAME,
    key_to_label,
)
from dimwright.functions.derivations import Derivation
from dimwright.functions.sql import (
    Sql,
    array,
    literal,
    map_lookup,
    explode_structs,
    record,
)
from dimwright.functions.temporal import whole_second_text
from dimwright.model.dimension import DimensionSpec
from dimwright.model.schema import TableSchema
from dimwright.profiling.columns import (
    Dataset,
    profile_columns,
    profile_datasets,
    profile_domains,
    value_counts,
)
from dimwright.profiling.rules import profile_mapping, profile_transformations
from dimwright.quality.health import Check, health_report
from dimwright.sources.scratch import materialize

MAX_DOMAIN_VALUES = 50
"""Default maximum number of distinct values listed per column in the data dictionary."""


def _build_sheet(
    df: DataFrame, sheet_name: str, row_no: Sql, **cell_exprs: Sql
) -> DataFrame:
    """Build a section's sheet from one expression per canonical key. '#' is the row number."""
    section = SECTION_BY_NAME[sheet_name]
    cells = {
        heading: f"coalesce(CAST({row_no if heading == '#' else cell_exprs[key]} AS STRING), '')"
        for key, heading in section.columns.items()
    }
    heading, value = section.highlight or (None, None)
    highlighted = f"{cells[heading]} = {literal(value)}" if heading else "false"
    return df.selectExpr(
        f"CAST({row_no} AS INT) AS row_no",
        f"{array(cells.values())} AS cells",
        f"{highlighted} AS highlighted",
    )


def _yes_no(condition: Sql) -> Sql:
    return f"IF({condition}, 'Yes', 'No')"


def _header_sheet(
    spec: DimensionSpec, source_df: DataFrame, overrides: Mapping[str, str]
) -> DataFrame:
    header_values = {
        "document_title": f"Mapping of {spec.target.name}",
        "stored_procedure": "dimwright.plans.load.run_load",
        "source_table": spec.source.name,
        "target_table": spec.target.name,
        "load_strategy": "Type 1: insert new rows, overwrite changed ones, delete none",
        "description": spec.target.description,
        "dependencies": f"{spec.source.name}, {spec.staging.name}",
        "error_handling": "The first error is logged and raised; nothing is published",
        **overrides,
    }
    value_exprs = {key: literal(header_values.get(key, "")) for key in HEADER_KEYS}
    value_exprs["estimated_row_volume"] = "printf('%d rows per full extract', count(*))"
    rows = (
        record(row_no=literal(row_no), cells=array([literal(key_to_label(key)), value]))
        for row_no, (key, value) in enumerate(value_exprs.items(), start=1)
    )
    return source_df.selectExpr(explode_structs(rows), "false AS highlighted")


def _data_set_sheet(datasets: Sequence[Dataset]) -> DataFrame:
    table_names = [dataset.schema.name for dataset in datasets]
    freshness_note = f"'Newest row: ' || {whole_second_text('latest_time')}"
    return _build_sheet(
        profile_datasets(datasets),
        "data_sets",
        f"array_position({literal(table_names)}, table_name)",
        name=map_lookup(
            "table_name", {name: key_to_label(name) for name in table_names}
        ),
        database="database_name",
        schema="schema_name",
        table_name="table_name",
        type="dataset_type",
        row_count_estimate="row_count",
        description=f"concat_ws('. ', description, {freshness_note})",
    )


def _column_sheet(
    sheet_name: str, profile_df: DataFrame, schema: TableSchema, primary_key: str
) -> DataFrame:
    description = map_lookup(
        "column_name", {field.name: field.description for field in schema}
    )
    return _build_sheet(
        profile_df,
        sheet_name,
        "column_number",
        column_name="column_name",
        data_type="data_type",
        nullable=_yes_no("NOT is_required"),
        primary_key=_yes_no(f"column_name = {literal(primary_key)}"),
        is_unique=_yes_no("is_unique"),
        default_value="default_value",
        column_type="column_type",
        description=f"printf('%s (%d null, %d distinct)', {description}, null_count, distinct_count)",
        sample_value="sample_value",
    )


def _dictionary_sheet(
    spec: DimensionSpec, profile_df: DataFrame, top_values_df: DataFrame
) -> DataFrame:
    top_values = (
        "sort_array(collect_list(struct(value_rank, common_value))).common_value"
    )
    value_range = "to_json(array(min_value, max_value))"
    omitted_count = "distinct_count - json_array_length(commonest)"
    omitted_note = (
        f"IF({omitted_count} > 0, concat(' and ', {omitted_count}, ' more'), '')"
    )
    domains_df = (
        top_values_df.join(broadcast(profile_df), "column_name")
        .groupBy(
            "column_name", "min_value", "max_value", "max_length", "distinct_count"
        )
        .agg(expr(f"to_json({top_values}) AS commonest"))
    )
    metadata_df = profile_df.sparkSession.range(1, numPartitions=1).selectExpr(
        explode_structs(
            record(
                column_number=literal(column_number),
                column_name=literal(field.name),
                business_name=literal(key_to_label(field.name)),
                data_type=literal(field.type_text),
                required=literal(field.required),
                meaning=literal(field.description),
                origin=literal(
                    spec.source.name if field.name in spec.source.names else "the load"
                ),
            )
            for column_number, field in enumerate(spec.target, start=1)
        )
    )
    return _build_sheet(
        metadata_df.join(broadcast(domains_df), "column_name", "left"),
        "data_dictionary",
        "column_number",
        column_name="column_name",
        business_name="business_name",
        data_type="substring_index(data_type, '(', 1)",
        length_precision="regexp_extract(data_type, '[(](.*)[)]')",
        nullable=_yes_no("NOT required"),
        domain_valid_values=f"concat('Range ', {value_range}, '; values ', commonest, {omitted_note})",
        business_definition="meaning",
        source_system="origin",
        notes="concat('The longest value has ', max_length, ' characters')",
    )


def _mapping_sheet(spec: DimensionSpec, profile_df: DataFrame) -> DataFrame:
    source_type = map_lookup(
        "name", {field.name: field.type_text for field in spec.staging}
    )
    return _build_sheet(
        profile_df,
        "mapping",
        "mapping_number",
        source_column="array_join(source_columns, ', ')",
        source_data_type=f"array_join(transform(source_columns, name -> {source_type}), ', ')",
        target_column="target_column",
        target_data_type=map_lookup(
            "target_column", {f.name: f.type_text for f in spec.target}
        ),
        mapping_type="mapping_type",
        mapping_rule="mapping_rule",
        join_key=_yes_no("is_join_key"),
        null_handling="null_handling",
        notes="concat(disagreeing_rows, ' of ', rows_compared, ' rows disagree with staging')",
    )


def health_check_sheet(report_df: DataFrame) -> DataFrame:
    """Format a health report as the health-check sheet, appending each result to its description."""
    result_text = (
        "printf('%s, with %d observed', IF(passed, 'Passed', 'Failed'), observed)"
    )
    return _build_sheet(
        report_df,
        "health_checks",
        "check_number",
        check_category="check_category",
        check_name="check_name",
        check_description=f"concat(check_description, '. ', {result_text})",
        sql_query="check_rule",
        expected_result="expected",
        severity="severity",
        frequency="frequency",
    )


def _transformation_sheet(
    spec: DimensionSpec, profile_df: DataFrame, as_of: datetime
) -> DataFrame:
    case_counts = (
        "sort_array(collect_list(printf('%s: %d rows', rule_case, row_count)))"
    )
    rule_summary_df = profile_df.groupBy("target_column").agg(
        expr(f"array_join({case_counts}, '; ') AS cases"),
        expr("max(struct(row_count, example_inputs, example_output)) AS typical"),
    )

    def build_rule_lookup(get_value: Callable[[Derivation], str]) -> Sql:
        return map_lookup(
            "target_column", {rule.name: get_value(rule) for rule in spec.derivations}
        )

    return _build_sheet(
        rule_summary_df,
        "transformations",
        f"array_position({literal(list(spec.derived))}, target_column)",
        transformation_name=build_rule_lookup(lambda rule: key_to_label(rule.name)),
        target_column="target_column",
        source_columns=build_rule_lookup(lambda rule: ", ".join(rule.inputs)),
        transformation_type=build_rule_lookup(lambda rule: rule.kind),
        business_rule=build_rule_lookup(lambda rule: rule.rule),
        sql_logic=build_rule_lookup(lambda rule: rule.sql(as_of)),
        null_handling=build_rule_lookup(lambda rule: rule.null_handling),
        edge_cases="cases",
        example_input="array_join(typical.example_inputs, ', ', 'NULL')",
        example_output="coalesce(typical.example_output, 'NULL')",
    )


def build_profiled_sheets(
    spec: DimensionSpec,
    datasets: Sequence[Dataset],
    checks: Sequence[Check],
    as_of: datetime,
    header: Mapping[str, str] | None = None,
    domain_values: int = MAX_DOMAIN_VALUES,
) -> dict[str, DataFrame]:
    """Return the eight sheets keyed by name. Their size depends on the spec, not the data volume.

    ``datasets`` must include the source, staging and target tables and every table ``checks`` read.
    ``header`` supplies metadata that cannot be profiled, such as the author. The data dictionary
    lists each column's ``domain_values`` most frequent values and the number of values omitted.
    """
    tables = {dataset.schema.name: dataset.rows for dataset in datasets}
    source_df, staging_df, target_df = (
        tables[t.name] for t in (spec.source, spec.staging, spec.target)
    )
    source_profile_df = profile_columns(source_df, spec.source)
    counts_df = materialize(value_counts(target_df, spec.target))
    target_profile_df = materialize(
        profile_columns(target_df, spec.target, spec, counts_df)
    )
    top_values_df = profile_domains(target_df, spec.target, domain_values, counts_df)
    rule_cases_df = profile_transformations(staging_df, spec, as_of)
    return {
        HEADER: _header_sheet(
            spec, source_df, {"created_date": str(as_of.date()), **(header or {})}
        ),
        "data_sets": _data_set_sheet(datasets),
        "source_data": _column_sheet(
            "source_data", source_profile_df, spec.source, spec.business_key
        ),
        "target_data": _column_sheet(
            "target_data", target_profile_df, spec.target, spec.surrogate_key
        ),
        "data_dictionary": _dictionary_sheet(spec, target_profile_df, top_values_df),
        "mapping": _mapping_sheet(
            spec, profile_mapping(staging_df, target_df, spec, as_of)
        ),
        "health_checks": health_check_sheet(health_report(checks, tables)),
        "transformations": _transformation_sheet(spec, rule_cases_df, as_of),
    }
