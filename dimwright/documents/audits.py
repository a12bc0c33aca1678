"""Audit model output for structural errors, inconsistencies and hallucinations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimwright.documents.fields import section_fields
from dimwright.documents.layout import HEADER, MIN_HEALTH_CHECKS, PARTS, SECTIONS
from dimwright.documents.responses import (
    RESPONSE_ORDER,
    get_latest_documents,
    deduplicate_responses,
    read_documents,
)
from dimwright.documents.uploads import IS_UTF8, SQL_TEXT
from dimwright.functions.sql import Sql, literal, explode_structs, record
from dimwright.operators.latest import RECENCY, get_latest_n_rows
from dimwright.operators.sizing import text_bytes
from dimwright.operators.skew import lookup_join
from dimwright.sources.scratch import materialize_measured

_MAPPED_COLUMNS = ("target_column", "source_column")

_SIZED_TYPES = {"text": "^n?(var)?char *[(]", "decimal": "^(decimal|numeric) *[(]"}
_FIRST_SIZE = "[(] *([0-9]+)"
_SECOND_SIZE = ", *([0-9]+)"


def _count_invalid_labels(section: str, key: str, labels: tuple[str, ...]) -> Sql:
    allowed = literal([label.lower() for label in labels])
    is_invalid = f"found -> NOT coalesce(array_contains({allowed}, found.{key}), false)"
    return f"size(filter({section_fields(section, [key])}, {is_invalid}))"


def validate_documents(responses: DataFrame) -> DataFrame:
    """Check each document for exactly the eight parts, enough health checks and valid labels."""
    labelled = [section for section in SECTIONS if section.labels]
    type_mismatches = (
        f"IF(try_element_at(outline, '{part}').kind <> '{json_type}', 1, 0)"
        for part, json_type in (
            dict.fromkeys(PARTS, "array") | {HEADER: "object"}
        ).items()
    )
    invalid_counts = (
        _count_invalid_labels(s.name, *rule)
        for s in labelled
        for rule in s.labels.items()
    )
    findings = read_documents(
        responses, ["outline", *(s.name for s in labelled)]
    ).selectExpr(
        "response_id",
        f"size(array_except({literal(PARTS)}, map_keys(outline))) AS missing_keys",
        f"size(array_except(map_keys(outline), {literal(PARTS)})) AS extra_keys",
        f"{' + '.join(type_mismatches)} AS misshapen_keys",
        "coalesce(array_size(array_compact(health_checks)), 0) AS check_count",
        f"{' + '.join(invalid_counts)} AS bad_labels",
    )
    error_count = "missing_keys + extra_keys + misshapen_keys + bad_labels"
    passed = f"check_count >= {MIN_HEALTH_CHECKS} AND {error_count} = 0"
    return findings.distinct().withColumn("passed", F.expr(passed))


def mapping_coverage(responses: DataFrame) -> DataFrame:
    """Find mismatches between a document's mapping sheet and its source and target sheets."""
    column_names = read_documents(
        responses, ["source_data", "target_data", "mapping"]
    ).selectExpr(
        "response_id",
        f"{section_fields('source_data', ['column_name'])}.column_name AS sources",
        f"{section_fields('target_data', ['column_name'])}.column_name AS targets",
        f"sort_array({section_fields('mapping', _MAPPED_COLUMNS)}) AS mapped",
    )
    is_duplicate = "(name, nth) -> name = get(mapped, nth - 1).target_column"
    findings = {
        "unmapped_target": "array_except(targets, mapped.target_column)",
        "unused_source": "array_except(sources, mapped.source_column)",
        "unknown_target": "array_except(mapped.target_column, targets)",
        "unknown_source": "array_except(mapped.source_column, sources)",
        "mapped_twice": f"array_distinct(filter(mapped.target_column, {is_duplicate}))",
    }
    structs = (
        record(finding=literal(finding), names=expr)
        for finding, expr in findings.items()
    )
    return (
        deduplicate_responses(column_names)
        .selectExpr("response_id", explode_structs(structs))
        .selectExpr("response_id", "finding", "explode(names) AS column_name")
        .filter("column_name IS NOT NULL")
    )


def _capacity(sql_type: Sql) -> Sql:
    """Parse a type into its ``family`` and capacity ``before`` and ``after`` the decimal point."""

    def extract_size(pattern: str) -> Sql:
        return f"TRY_CAST(regexp_extract({sql_type}, {literal(pattern)}) AS DOUBLE)"

    length = f"IF({sql_type} LIKE '%(max)', double('inf'), {extract_size(_FIRST_SIZE)})"
    scale = f"coalesce({extract_size(_SECOND_SIZE)}, 0)"
    cases = (
        f"WHEN {sql_type} RLIKE '{regex}' THEN '{name}'"
        for name, regex in _SIZED_TYPES.items()
    )
    return record(
        family=f"CASE {' '.join(cases)} END", before=f"{length} - {scale}", after=scale
    )


def narrowing_mappings(responses: DataFrame) -> DataFrame:
    """Find mappings in the latest documents whose target type is narrower than the source type.

    Only text-to-text and decimal-to-decimal mappings are compared. ``risk`` is 'too_long' or
    'overflow', which would fail a load, or 'lost_digits', which would silently lose precision.
    """
    mappings = section_fields(
        "mapping", [*_MAPPED_COLUMNS, "source_data_type", "target_data_type"]
    )
    documents = read_documents(responses, ["mapping"]).withColumn(
        "mapping", F.expr(mappings)
    )
    risk = """CASE
        WHEN given.before > room.before THEN IF(room.family = 'text', 'too_long', 'overflow')
        WHEN given.after > room.after THEN 'lost_digits'
    END"""
    return (
        get_latest_documents(documents)
        .selectExpr("file_id", "response_id", "inline(array_distinct(mapping))")
        .filter("source_data_type <> target_data_type")
        .withColumn("given", F.expr(_capacity("source_data_type")))
        .withColumn("room", F.expr(_capacity("target_data_type")))
        .withColumn("risk", F.expr(risk))
        .filter("given.family = room.family AND risk IS NOT NULL")
        .drop("given", "room")
    )


def ungrounded_columns(responses: DataFrame, files: DataFrame) -> DataFrame:
    """Find mapped column names that do not appear as tokens in the documented procedure."""
    column_refs = (
        read_documents(responses, ["mapping"])
        .selectExpr("*", f"{section_fields('mapping', _MAPPED_COLUMNS)} AS mapped")
        .selectExpr(
            "response_id",
            "file_id",
            "array_compact(concat(mapped.source_column, mapped.target_column)) AS names",
        )
    )
    # Tokenize before lowercasing, because a few non-ASCII characters become ASCII letters when
    # lowercased.
    tokens = f"array_join(array_distinct(split({SQL_TEXT}, '[^A-Za-z0-9_]+')), ' ')"
    vocabulary, metrics = materialize_measured(
        files.filter(IS_UTF8).selectExpr("file_id", f"lower({tokens}) AS words"),
        size=text_bytes("words"),
    )
    column_refs = deduplicate_responses(column_refs)
    size = metrics["size"]
    return (
        lookup_join(
            column_refs,
            vocabulary,
            "file_id",
            spread_by=["response_id"],
            lookup_bytes=size,
        )
        .selectExpr(
            "*", "explode(array_except(names, split(words, ' '))) AS column_name"
        )
        .selectExpr(
            "response_id",
            "column_name",
            "file_id",
            "size(names) - size(array_remove(names, column_name)) AS mentions",
        )
    )


def document_revision_diff(responses: DataFrame) -> DataFrame:
    """Return the target columns whose mappings differ between each file's latest two documents."""
    rules = section_fields(
        "mapping", [*_MAPPED_COLUMNS, "mapping_type", "mapping_rule"]
    )
    documents = read_documents(responses, ["mapping"]).selectExpr(
        "file_id", *RESPONSE_ORDER, f"{rules} AS rules"
    )
    rule_diff = (
        "concat(array_except(new.rules, old.rules), array_except(old.rules, new.rules))"
    )
    return (
        get_latest_n_rows(
            deduplicate_responses(documents), ["file_id"], RESPONSE_ORDER, 2
        )
        .groupBy("file_id")
        .agg(
            F.expr(f"min_by(struct(response_id, rules), {RECENCY}) AS new"),
            F.expr(f"max_by(struct(response_id, rules), {RECENCY}) AS old"),
        )
        .filter("old.response_id <> new.response_id")
        .selectExpr(
            "*", f"explode(array_distinct({rule_diff}.target_column)) AS target_column"
        )
        .filter("target_column IS NOT NULL")
        .selectExpr(
            "file_id",
            "target_column",
            """CASE
                WHEN array_position(old.rules.target_column, target_column) = 0 THEN 'added'
                WHEN array_position(new.rules.target_column, target_column) = 0 THEN 'removed'
                ELSE 'changed'
            END AS change_kind""",
            "old.response_id AS old_response_id",
            "new.response_id AS new_response_id",
        )
    )
