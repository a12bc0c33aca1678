"""Export documents as JSON Lines and as one CSV dataset per sheet."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    count,
    from_json,
    lit,
    regexp_replace,
    struct,
    substring_index,
    to_json,
)

from dimwright.documents.layout import PARTS, get_headings
from dimwright.documents.sheets import document_sheets
from dimwright.functions.sql import array, literal

DOCUMENT_COLUMNS = ("document_json", *PARTS)
"""The decoded response columns required for export."""

_DOCUMENT_KEY = ',"document":'

# Use RFC 4180 quoting, preserving whitespace and line breaks inside cells.
_CSV = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def _to_ddl(types: Mapping[str, str]) -> str:
    return ", ".join(f"{name} {data_type}" for name, data_type in types.items())


def write_sheet(rows: DataFrame, folder: str, sheet: str) -> None:
    """Write a sheet as CSV, expanding ``cells`` into one trailing column per heading."""
    leading_cols = [name for name in rows.columns if name != "cells"]
    cells = (
        f"cells[{i}] AS `{heading}`" for i, heading in enumerate(get_headings(sheet))
    )
    rows.selectExpr(*leading_cols, *cells).write.options(**_CSV).csv(
        f"{folder}/{sheet}", quoteAll=True
    )


def read_sheet(
    spark: SparkSession, folder: str, sheet: str, ids: Mapping[str, str]
) -> DataFrame:
    """Read an exported sheet from CSV. ``ids`` maps ID column names to their data types."""
    leading_cols = {**ids, "row_no": "int", "highlighted": "boolean"}
    cell_cols = dict.fromkeys(
        (f"`{heading}`" for heading in get_headings(sheet)), "string"
    )
    reader = spark.read.schema(_to_ddl(leading_cols | cell_cols)).options(**_CSV)
    cells = array(f"coalesce({name}, '')" for name in cell_cols)
    rows = reader.csv(f"{folder}/{sheet}", multiLine=True, mode="FAILFAST")
    return rows.selectExpr(
        f"{literal(sheet)} AS sheet", *leading_cols, f"{cells} AS cells"
    )


def read_sheets(spark: SparkSession, folder: str, ids: Mapping[str, str]) -> DataFrame:
    """Read all eight sheets and union them into one DataFrame."""
    return reduce(
        DataFrame.union, (read_sheet(spark, folder, sheet, ids) for sheet in PARTS)
    )


def write_json(documents: DataFrame, folder: str, ids: Sequence[str]) -> None:
    """Write one JSON line per document, with its IDs and ``document_json`` as a nested object."""
    json_prefix = regexp_replace(to_json(struct(*ids)), r"\}\z", _DOCUMENT_KEY)
    documents.select(concat(json_prefix, "document_json", lit("}"))).write.text(
        f"{folder}/documents"
    )


def build_sheet_writers(
    sheets: Mapping[str, DataFrame], folder: str
) -> list[Callable[[], None]]:
    """Return callables that write the sheets to ``folder``. They can run concurrently."""
    return [partial(write_sheet, rows, folder, sheet) for sheet, rows in sheets.items()]


def build_document_writers(
    documents: DataFrame, folder: str, ids: Sequence[str]
) -> list[Callable[[], None]]:
    """Return callables that export ``documents``, which must contain ``DOCUMENT_COLUMNS``.

    Pass a materialized DataFrame so that each writer reads only the column it needs.
    """
    sheets = document_sheets(documents, ids)
    return [
        partial(write_json, documents, folder, ids),
        *build_sheet_writers(sheets, folder),
    ]


def measure_export(
    spark: SparkSession, folder: str, ids: Mapping[str, str]
) -> DataFrame:
    """Read an export and count rows, non-empty cells and characters per document and sheet."""
    # Parse only each line's leading IDs: Spark's JSON reader rejects deeply nested documents.
    ids_json = concat(substring_index("value", _DOCUMENT_KEY, 1), lit("}"))
    sheet_defaults = (
        spark.read.text(f"{folder}/documents")
        .select(from_json(ids_json, _to_ddl(ids), {"mode": "FAILFAST"}).alias("ids"))
        .select("ids.*")
        .selectExpr(
            *ids, f"explode({literal(PARTS)}) AS sheet", "0 AS filled", "0 AS chars"
        )
    )
    row_metrics = read_sheets(spark, folder, ids).selectExpr(
        *ids,
        "sheet",
        "row_no",
        "size(array_remove(cells, '')) AS filled",
        "length(array_join(cells, '')) AS chars",
    )
    return (
        row_metrics.unionByName(sheet_defaults, allowMissingColumns=True)
        .groupBy(*ids, "sheet")
        .agg(
            count("row_no").alias("row_count"),
            F.sum("filled").alias("filled_cells"),
            F.sum("chars").alias("total_chars"),
        )
    )
