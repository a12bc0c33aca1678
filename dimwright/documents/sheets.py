"""Flatten documents into sheets of text cells."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from dimwright.documents import fields
from dimwright.documents.layout import (
    HEADER,
    HEADER_KEYS,
    SECTIONS,
    Section,
    key_to_label,
)
from dimwright.functions.sql import Sql, any_of, array, literal, explode_structs, record


def unpivot_header(documents_df: DataFrame, id_columns: Sequence[str]) -> DataFrame:
    """Unpivot each document's header into ordered label/value rows. Missing values become ''."""
    header_fields = explode_structs(
        record(
            field_no=literal(field_no),
            field_label=literal(key_to_label(key)),
            key=literal(key),
        )
        for field_no, key in enumerate(HEADER_KEYS, start=1)
    )
    value_expr = f"coalesce({fields.exact_text(HEADER, 'key')}, '') AS field_value"
    return documents_df.selectExpr(*id_columns, HEADER, header_fields).selectExpr(
        *id_columns, "field_no", "field_label", value_expr
    )


def _unpivot_sections(
    documents_df: DataFrame, id_columns: Sequence[str], sections: Sequence[Section]
) -> DataFrame:
    section_structs = (
        record(section_name=literal(s.name), entries=s.name) for s in sections
    )
    return documents_df.selectExpr(*id_columns, explode_structs(section_structs))


def _section_headings(sections: Sequence[Section]) -> Sql:
    cases = (
        f"WHEN {literal(s.name)} THEN {fields.heading_variants(s.columns)}"
        for s in sections
    )
    return f"CASE section_name {' '.join(cases)} END"


def _is_highlighted(section: Section) -> Sql:
    heading, value = section.highlight
    cell = f"get(cells, {section.headings.index(heading)})"
    return f"section_name = {literal(section.name)} AND lower({cell}) = {literal(value.lower())}"


def flatten_sections(
    documents_df: DataFrame,
    id_columns: Sequence[str],
    sections: Sequence[Section] = SECTIONS,
    try_canonical_keys: bool = False,
) -> DataFrame:
    """Flatten sections into one numbered row per element, with one ``cells`` value per heading.

    Some headings, such as '#' and 'Table/View', do not match their canonical key and stay blank.
    Set ``try_canonical_keys`` to populate them as well.
    """
    # Records in a section usually share the same keys, so resolve each distinct key list once.
    keys = "coalesce(entry.keys, array())"
    positions = fields.heading_positions(
        "key_lists", _section_headings(sections), try_canonical_keys
    )
    cells = fields.cells_at(
        "entry", f"positions[array_position(key_lists, {keys}) - 1]"
    )
    highlighted = any_of(
        _is_highlighted(section) for section in sections if section.highlight
    )
    return (
        _unpivot_sections(documents_df, id_columns, sections)
        .withColumn(
            "key_lists", expr(f"array_distinct(transform(entries, entry -> {keys}))")
        )
        .withColumn("positions", expr(positions))
        .selectExpr(
            "*", f"posexplode(transform(entries, entry -> {cells})) AS (nth, cells)"
        )
        .selectExpr(
            *id_columns,
            "section_name",
            "nth + 1 AS row_no",
            "cells",
            f"{highlighted} AS highlighted",
        )
    )


def resolve_fields(
    documents_df: DataFrame, sections: Sequence[Section] = SECTIONS
) -> DataFrame:
    """Count records by section, heading, matched key and matching rule. Rule 0 means no match.

    Records with the same keys resolve identically, so each distinct key list is resolved only once.
    """
    match_rules = array(fields.heading_rules("spelled", "heading"))
    return (
        _unpivot_sections(documents_df, [], sections)
        .selectExpr("section_name", "explode(entries.keys) AS keys")
        .filter("keys IS NOT NULL")
        .groupBy("section_name", "keys")
        .agg(count("*").alias("records"))
        .withColumn("spelled", expr(fields.key_variants("keys")))
        .selectExpr("*", f"explode({_section_headings(sections)}) AS heading")
        .withColumn("found", expr(match_rules))
        .groupBy(
            "section_name",
            col("heading.text").alias("heading"),
            expr(
                "int(array_position(transform(found, at -> at > 0), true)) AS rule_no"
            ),
            expr(
                "coalesce(get(keys, int(get(array_compact(found), 0)) - 1), '') AS matched_key"
            ),
        )
        .agg(F.sum("records").alias("record_count"))
    )


def document_sheets(
    documents_df: DataFrame, id_columns: Sequence[str]
) -> dict[str, DataFrame]:
    """Return the eight sheets by name, each with ``id_columns``, row_no, cells and highlighted."""
    header_df = unpivot_header(documents_df, id_columns).selectExpr(
        *id_columns,
        "field_no AS row_no",
        "array(field_label, field_value) AS cells",
        "false AS highlighted",
    )
    return {HEADER: header_df} | {
        section.name: flatten_sections(documents_df, id_columns, [section]).drop(
            "section_name"
        )
        for section in SECTIONS
    }
