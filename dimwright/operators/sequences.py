"""Skew-resistant window operations that avoid processing all rows of a key in one task.

A plain window sorts all rows of a key in a single task. Here a key's rows are split into blocks by
their position, which must be an integer that is unique within the key, such as a log id. Windows
run within blocks, and values cross block boundaries through one summary row per block.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from dimwright.functions.sql import Sql

BLOCK_BITS = 16
"""Each block spans 2^16 positions, which bounds its row count."""


def _assign_blocks(rows: DataFrame, position_col: str, value: Sql) -> DataFrame:
    block_expr = f"shiftright({position_col}, {BLOCK_BITS})"
    return rows.selectExpr("*", f"{block_expr} AS _block", f"{value} AS _value")


def with_nearest_non_null(
    rows: DataFrame,
    key: str,
    position_col: str,
    value: Sql,
    name: str,
    *,
    following: bool = False,
) -> DataFrame:
    """Add a column with ``value`` forward-filled per key, or backward-filled if ``following``."""
    direction, boundary_agg = ("DESC", "min_by") if following else ("ASC", "max_by")
    blocks_df = _assign_blocks(rows, position_col, value)
    row_window = f"PARTITION BY {key}, _block ORDER BY {position_col} {direction} ROWS UNBOUNDED PRECEDING"
    block_window = (
        f"PARTITION BY {key} ORDER BY _block {direction}"
        " ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    carryover_df = (
        blocks_df.groupBy(key, "_block")
        .agg(
            expr(f"{boundary_agg}(_value, nvl2(_value, {position_col}, NULL)) AS _edge")
        )
        .selectExpr(
            key, "_block", f"last(_edge, true) OVER ({block_window}) AS _carried"
        )
    )
    return (
        blocks_df.join(carryover_df, [key, "_block"])
        .withColumn(
            name, expr(f"coalesce(last(_value, true) OVER ({row_window}), _carried)")
        )
        .drop("_block", "_value", "_carried")
    )


def with_preceding_values(
    rows: DataFrame, key: str, position_col: str, value: Sql, count: int, name: str
) -> DataFrame:
    """Add an array of ``value`` from up to ``count`` preceding rows per key, nearest first.

    ``value`` must not be null.
    """

    def collect_preceding(column: str, window: Sql) -> Sql:
        frame = f"ROWS BETWEEN {count} PRECEDING AND 1 PRECEDING"
        return f"reverse(collect_list({column}) OVER ({window} {frame}))"

    row_window = f"PARTITION BY {key}, _block ORDER BY {position_col}"
    block_window = f"PARTITION BY {key} ORDER BY _block"
    blocks_df = _assign_blocks(rows, position_col, value).selectExpr(
        "*",
        f"{collect_preceding('_value', row_window)} AS _near",
        f"lead({position_col}) OVER ({row_window}) IS NULL AS _ends_block",
    )
    carryover_df = (
        blocks_df.filter("_ends_block")
        .withColumn("_tail", expr("array_prepend(_near, _value)"))
        .selectExpr(
            key,
            "_block",
            f"flatten({collect_preceding('_tail', block_window)}) AS _far",
        )
    )
    return (
        blocks_df.join(carryover_df, [key, "_block"])
        .withColumn(name, expr(f"slice(concat(_near, _far), 1, {count})"))
        .drop("_block", "_value", "_near", "_ends_block", "_far")
    )
