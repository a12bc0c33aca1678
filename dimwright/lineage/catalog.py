"""Table- and column-level lineage derived from the latest mapping documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, expr, from_json

from dimwright.documents.audits import document_revision_diff
from dimwright.documents.fields import fields, section_fields
from dimwright.documents.layout import HEADER
from dimwright.documents.responses import (
    RESPONSE_ORDER,
    get_latest_documents,
    read_documents,
)
from dimwright.functions.sql import Sql
from dimwright.operators.graph import fewest_hops, longest_depths, find_reachable_nodes
from dimwright.sources.scratch import materialize

_COLUMN_EDGE_KEYS = ["source_table", "source_column", "target_table", "target_column"]


def column_lineage(responses: DataFrame) -> DataFrame:
    """Return each source-to-target column mapping with the number of files that define it."""
    mappings_expr = section_fields(
        "mapping", ["source_column", "target_column", "mapping_type"]
    )
    documents = read_documents(responses, [HEADER, "mapping"]).selectExpr(
        "file_id",
        *RESPONSE_ORDER,
        f"{fields(HEADER, ['source_table', 'target_table'])} AS tables",
        f"{mappings_expr} AS mapped",
    )
    return (
        get_latest_documents(documents)
        .selectExpr("file_id", "tables.*", "inline(mapped)")
        .dropna(subset=_COLUMN_EDGE_KEYS)
        .groupBy(*_COLUMN_EDGE_KEYS)
        .agg(
            count_distinct("file_id").alias("file_count"),
            expr("bool_or(mapping_type <=> 'transformation') AS is_transformed"),
        )
    )


def remapped_columns(responses: DataFrame) -> DataFrame:
    """Return the ``table_name`` and ``column_name`` of each target remapped by a revision."""
    target_tables = read_documents(responses, [HEADER]).selectExpr(
        "response_id AS new_response_id",
        f"{fields(HEADER, ['target_table'])}.target_table AS table_name",
    )
    changes = document_revision_diff(responses).join(
        target_tables.dropna().distinct(), "new_response_id"
    )
    return changes.selectExpr("table_name", "target_column AS column_name")


def column_impact(mappings: DataFrame, changed: DataFrame) -> DataFrame:
    """Return the ``changed`` columns and all columns downstream of them in ``mappings``.

    Each column appears once, with the nearest changed column and the number of hops from it.
    """
    edges = mappings.selectExpr(
        "to_json(array(source_table, source_column)) AS src",
        "to_json(array(target_table, target_column)) AS dst",
    )
    origins = changed.selectExpr(
        "to_json(array(lower(table_name), lower(column_name))) AS origin"
    )
    parsed_endpoints = {
        col_name: from_json(col_name, "array<string>")
        for col_name in ("origin", "node")
    }
    return (
        find_reachable_nodes(materialize(edges), origins)
        .withColumns(parsed_endpoints)
        .selectExpr(
            "origin[0] AS upstream_table",
            "origin[1] AS upstream_column",
            "node[0] AS downstream_table",
            "node[1] AS downstream_column",
            "hops",
        )
    )


def table_edges(responses: DataFrame) -> DataFrame:
    """Return the distinct edges from each ``src`` table to the ``dst`` tables loaded from it."""

    def table_names_expr(table_type: str) -> Sql:
        name_expr = f"IF(named.type = '{table_type}', concat(named.schema, '.', named.table_name), NULL)"
        return (
            f"array_distinct(array_compact(transform(data_sets, named -> {name_expr})))"
        )

    data_sets_expr = section_fields("data_sets", ["schema", "table_name", "type"])
    documents = (
        read_documents(responses, ["data_sets"])
        .withColumn("data_sets", expr(data_sets_expr))
        .selectExpr(
            "file_id",
            *RESPONSE_ORDER,
            f"{table_names_expr('source')} AS sources",
            f"{table_names_expr('target')} AS targets",
        )
    )
    return (
        get_latest_documents(documents)
        .selectExpr("explode(sources) AS src", "targets")
        .selectExpr("src", "explode(targets) AS dst")
        .filter("src <> dst")
        .distinct()
    )


def table_impact(edges: DataFrame) -> DataFrame:
    """Return each table's downstream tables with the minimum number of hops to each."""
    return fewest_hops(edges).toDF("upstream_table", "downstream_table", "hops")


def load_order(edges: DataFrame) -> DataFrame:
    """Assign each table a load wave after all its sources, or flag it as blocked by a cycle."""
    edges = materialize(edges)
    source_counts = edges.groupBy(col("dst").alias("node")).agg(
        count("*").alias("sources")
    )
    return (
        longest_depths(edges)
        .join(source_counts, "node", "left")
        .selectExpr(
            "node AS table_name",
            "coalesce(sources, 0) AS source_count",
            "depth AS load_wave",
            "depth IS NULL AS is_blocked",
        )
    )
