"""Predefined lineage queries over a directory of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dimwright.functions.sql import literal, explode_structs, record
from dimwright.lineage import catalog
from dimwright.model.uploads import MODEL_RESPONSES
from dimwright.sources.tables import read_table


def column_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a catalog of column mappings across all documented procedures."""
    return catalog.column_lineage(read_table(spark, data_dir, MODEL_RESPONSES))


def column_impact(
    spark: SparkSession, data_dir: str, *, changed: str | None = None
) -> DataFrame:
    """List the columns to reload after a change to 'table.column,...' (default: all remapped)."""
    responses = read_table(spark, data_dir, MODEL_RESPONSES)
    if changed is None:
        changed_columns = catalog.remapped_columns(responses)
    else:
        name_parts = (name.strip().rpartition(".") for name in changed.split(","))
        rows = (
            record(table_name=literal(t), column_name=literal(c))
            for t, _, c in name_parts
        )
        changed_columns = spark.range(1, numPartitions=1).selectExpr(
            explode_structs(rows)
        )
    return catalog.column_impact(catalog.column_lineage(responses), changed_columns)


def lineage_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the downstream tables affected by a change to each documented table."""
    return catalog.table_impact(
        catalog.table_edges(read_table(spark, data_dir, MODEL_RESPONSES))
    )


def lineage_load_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documented tables to load waves and flag those blocked by circular dependencies."""
    return catalog.load_order(
        catalog.table_edges(read_table(spark, data_dir, MODEL_RESPONSES))
    )
