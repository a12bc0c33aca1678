"""Distributed, gap-free row numbering that avoids a single-partition window."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    get,
    monotonically_increasing_id,
    shiftright,
)

from dimwright.functions.sql import literal
from dimwright.sources.scratch import materialize_measured

# monotonically_increasing_id() puts the row index in these low bits and the partition ID above.
_POSITION_BITS = 33


def number_rows(
    df: DataFrame, order_by: Sequence[str], name: str, after: int = 0
) -> tuple[DataFrame, int]:
    """Number rows consecutively from ``after + 1`` and return the DataFrame and its row count.

    ``order_by`` must uniquely identify each row. Rows are globally sorted and materialized with
    their positions, because recomputing the sort may change the partition boundaries. Only
    per-partition row counts are then needed to convert positions to row numbers.
    """
    partition_id = shiftright("_position", _POSITION_BITS).cast("int")
    sorted_df, metrics = materialize_measured(
        df.orderBy(*order_by).withColumn("_position", monotonically_increasing_id()),
        rows=count("*"),
        last_partition=F.max(partition_id),
    )
    last_partition = metrics["last_partition"] or 0
    counts = (
        dict(sorted_df.groupBy(partition_id).count().collect())
        if last_partition
        else {}
    )
    offsets = list(
        accumulate((counts.get(i, 0) for i in range(last_partition)), initial=after + 1)
    )
    row_index = col("_position").bitwiseAND((1 << _POSITION_BITS) - 1)
    numbered = sorted_df.withColumn(
        name, get(expr(literal(offsets)), partition_id) + row_index
    )
    return numbered.drop("_position"), metrics["rows"]
