"""Joins that handle data skew by broadcasting or by salting hot keys.

Adaptive query execution is not sufficient: it splits a skewed join only if neither side is the
output of an aggregate or of another join on the same key.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil, sqrt
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    isnull,
    lit,
    pmod,
    sequence,
    when,
)

from dimwright.functions.sql import map_lookup
from dimwright.operators.sizing import get_broadcast_threshold, estimate_bytes
from dimwright.session import get_shuffle_partitions

HOT_KEY_THRESHOLD = 0.005
"""Minimum fraction of a table's rows for a key to be salted. At most 200 keys can qualify."""

# Salt buckets are hashed to tasks, so with n buckets per task the load varies by about 1 / sqrt(n).
_SALT_BUCKETS_PER_TASK = 16


class _Salt(NamedTuple):
    """Expressions for an extra join key that splits one side's hot keys into buckets."""

    one: Column
    """For the skewed side: one salt value per row."""
    each: Column
    """For the other side: a generator that replicates a hot key's rows for every salt value."""


def find_heavy_hitters(df: DataFrame, key: Column, min_support: float) -> DataFrame:
    """Return frequent values of ``key`` with their row counts and the total row count.

    A value is frequent if its fraction of the rows is at least ``min_support``. The first pass
    sketches at most ``1 / min_support`` candidates and the second counts only those, so neither
    shuffles, broadcasts or collects more than that many rows.
    """
    keys_df = df.select(key)
    (key_name,) = keys_df.columns
    sketch_df = keys_df.stat.freqItems([key_name], min_support)
    candidates_df = sketch_df.select(explode(sketch_df.columns[0]).alias("candidate"))
    return (
        keys_df.join(
            broadcast(candidates_df), col(key_name) == col("candidate"), "left"
        )
        .groupBy(col("candidate").alias(key_name))
        .agg(F.count("*").alias("estimated_rows"))
        .selectExpr(
            f"inline(collect_list(struct({key_name}, estimated_rows)))",
            "sum(estimated_rows) AS total_rows",
        )
        .filter(
            f"{key_name} IS NOT NULL AND estimated_rows >= {min_support!r}BD * total_rows"
        )
    )


def _build_salt(df: DataFrame, join_key: str, spread_by: Sequence[str]) -> _Salt:
    """Salt each hot key in proportion to its row count, to limit replication of the other side.

    The square root is the lower bound because the bucket counts of a join's two sides multiply.
    """
    num_buckets = _SALT_BUCKETS_PER_TASK * get_shuffle_partitions(df.sparkSession)
    buckets_by_key = {
        value: min(count, ceil(max(num_buckets * count / total, sqrt(num_buckets))))
        for value, count, total in find_heavy_hitters(
            df, col(join_key), HOT_KEY_THRESHOLD
        ).collect()
    }
    key_buckets = when(
        col(join_key).isin(list(buckets_by_key)),
        expr(map_lookup(join_key, buckets_by_key)),
    ).otherwise(1)
    return _Salt(
        pmod(
            F.hash(*spread_by),
            when(isnull(join_key), num_buckets).otherwise(key_buckets),
        ),
        explode(sequence(lit(0), key_buckets - 1)),
    )


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    *,
    spread_by: Sequence[str],
    how: str = "left",
    lookup_bytes: int | None = None,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Left or inner join a possibly skewed ``df`` to ``lookup_df``, which has one row per key.

    A lookup within the session's broadcast threshold is broadcast. Otherwise, rows with a hot or
    null key are salted by a hash of ``spread_by``. ``lookup_bytes`` overrides the optimizer's
    estimate when the caller knows an upper bound, and ``keys_from`` is a cheaper DataFrame than
    ``df`` to scan for hot keys.
    """
    size_bytes = estimate_bytes(lookup_df) if lookup_bytes is None else lookup_bytes
    if size_bytes <= get_broadcast_threshold(df.sparkSession):
        return df.join(broadcast(lookup_df), join_key, how)
    salt = _build_salt(df if keys_from is None else keys_from, join_key, spread_by)
    salted_df = df.withColumn("_salt", salt.one)
    replicated_df = lookup_df.withColumn("_salt", salt.each)
    if lookup_bytes is not None:
        # Force a sort-merge join so Spark does not broadcast based on a known underestimate.
        replicated_df = replicated_df.hint("merge")
    return salted_df.join(replicated_df, [join_key, "_salt"], how).drop("_salt")


def many_to_many_join(left: DataFrame, right: DataFrame, join_key: str) -> DataFrame:
    """Inner join two DataFrames of distinct rows, handling hot keys on either or both sides."""
    if estimate_bytes(right) <= get_broadcast_threshold(left.sparkSession):
        return left.join(broadcast(right), join_key)
    left_salt, right_salt = (
        _build_salt(side, join_key, side.columns) for side in (left, right)
    )
    left = left.withColumn("_left", left_salt.one).withColumn("_right", right_salt.each)
    right = right.withColumn("_right", right_salt.one).withColumn(
        "_left", left_salt.each
    )
    return left.join(right, [join_key, "_left", "_right"]).drop("_left", "_right")
