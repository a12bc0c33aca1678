"""Select the latest rows per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc_nulls_last, row_number

RECENCY = "recency"


def get_latest_n_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], n: int
) -> DataFrame:
    """Return the latest ``n`` rows per key, ordered by ``order_by`` descending with nulls last.

    The 1-based rank is added as ``recency``. Spark also applies the row number limit before the
    shuffle, so a hot key contributes at most ``n`` rows from each input partition.
    """
    window = Window.partitionBy(*keys).orderBy(*map(desc_nulls_last, order_by))
    ranked = df.withColumn(RECENCY, row_number().over(window))
    return ranked.filter(col(RECENCY) <= n)


def get_latest_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key, ordered by ``order_by`` descending with nulls last."""
    return get_latest_n_rows(df, keys, order_by, 1).drop(RECENCY)
