"""Render example workbooks as Markdown tables for embedding in prompts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_distinct, expr

from dimwright.documents.layout import PARTS, get_headings
from dimwright.functions.sql import Sql, literal

# Markdown format: sheet title prefix, empty-sheet placeholder, and maximum body cell length.
SHEET_TITLE = "### Sheet: "
EMPTY_SHEET = "(empty)"
CELL_WIDTH = 200

ROWS_PER_BLOCK = 1024


def _markdown_row(cells: Sql) -> Sql:
    return f"concat('| ', array_join({cells}, ' | ', ''), ' |')"


def _collect_ordered(value: str, order_by: str) -> Sql:
    """Build an aggregate that collects non-null values into an array sorted by ``order_by``."""
    return f"sort_array(collect_list(nvl2({value}, struct({order_by}, {value}), NULL))).{value}"


def workbooks_to_markdown(rows: DataFrame) -> DataFrame:
    """Render each workbook as Markdown, with one titled table per sheet in sheet order.

    The first row of each sheet is its header. Rows are rendered and sorted in blocks, so even a
    very long sheet is distributed across the cluster. Only the final concatenation runs in a
    single task, which has to hold the workbook's full text anyway.
    """
    body_cell = f"replace(replace(left(cell, {CELL_WIDTH}), '\\n', ' '), '|', '/')"
    body_row = _markdown_row(f"transform(cells, cell -> {body_cell})")
    blocks = (
        rows.selectExpr(
            "*", f"row_no DIV {ROWS_PER_BLOCK} AS block", f"{body_row} AS line"
        )
        .groupBy("workbook_id", "sheet_no", "block")
        .agg(
            expr("min_by(sheet_name, row_no) AS sheet_name"),
            expr("min_by(cells, nvl2(cells, row_no, NULL)) AS headings"),
            expr(f"{_collect_ordered('line', 'row_no')} AS lines"),
        )
    )
    separator = _markdown_row("array_repeat('---', size(headings))")
    table = f"concat_ws('\\n', {_markdown_row('headings')}, {separator}, slice(lines, 2, size(lines)))"
    text = f"concat('{SHEET_TITLE}', sheet_name, '\\n', nvl2(headings, {table}, '{EMPTY_SHEET}'))"
    sheets = (
        blocks.repartition("workbook_id")
        .groupBy("workbook_id", "sheet_no")
        .agg(
            expr("min_by(sheet_name, block) AS sheet_name"),
            expr("min_by(headings, nvl2(headings, block, NULL)) AS headings"),
            expr(f"flatten({_collect_ordered('lines', 'block')}) AS lines"),
        )
        .withColumn("text", expr(text))
    )
    return sheets.groupBy("workbook_id").agg(
        count("*").cast("int").alias("sheet_count"),
        expr(
            f"array_join({_collect_ordered('text', 'sheet_no')}, '\\n\\n') AS markdown"
        ),
    )


def unsupported_headings(rows: DataFrame) -> DataFrame:
    """Find example workbook headings that are not in the layout, with sheet and workbook counts.

    The prompt asks the model to follow the example, but output sheets have fixed columns, so
    values under these headings may be dropped. Matching ignores case and surrounding spaces.
    """
    supported = sorted(
        {heading.lower() for sheet in PARTS for heading in get_headings(sheet)}
    )
    return (
        rows.filter("cells IS NOT NULL")
        .groupBy("workbook_id", "sheet_no")
        .agg(
            expr(
                "transform(min_by(cells, row_no), cell -> lower(trim(cell))) AS headings"
            )
        )
        .selectExpr(
            "workbook_id",
            f"explode(array_except(headings, {literal(supported)})) AS heading",
        )
        .filter("heading <> ''")
        .groupBy("heading")
        .agg(
            count("*").alias("sheets"), count_distinct("workbook_id").alias("workbooks")
        )
    )
