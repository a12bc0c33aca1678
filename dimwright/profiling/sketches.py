"""Approximate profiles using mergeable sketches, for when exact profiles would shuffle too much."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from dimwright.functions.sql import Sql, literal, explode_structs, record

HLL_BITS = 14
"""2^14 registers give distinct counts a standard error of 0.8%."""

RANK_ACCURACY = 1_000
"""A percentile's relative rank error is at most 1 / RANK_ACCURACY."""

PERCENTILES = (10, 25, 50, 75, 90, 99)

_CENTS_OFFSET = 10**18
_LOW_BITS = 51


def approx_cardinality(df: DataFrame) -> DataFrame:
    """Return each column's non-null count and approximate distinct count in a single scan."""

    def build_cardinality_struct(name: str) -> Sql:
        # Hash the values first, because the sketch supports few types and ignores empty strings.
        sketch = f"hll_sketch_agg(nvl2({name}, xxhash64({name}), NULL), {HLL_BITS})"
        return record(
            column_name=literal(name),
            non_null_rows=f"count({name})",
            distinct_estimate=f"hll_sketch_estimate({sketch})",
        )

    return df.selectExpr(explode_structs(map(build_cardinality_struct, df.columns)))


def _amount_to_rank_key(amount: Sql) -> Sql:
    """A double that sorts as a decimal(18,2) amount does and keeps all of its digits.

    Spark's quantile sketch holds doubles, and a cast would turn amounts of more than 15 digits into
    values that never occur. The sketch only compares its values, so the cents can instead be
    divided between mantissa and exponent.
    """
    cents = f"(CAST({amount} * 100 AS BIGINT) + {_CENTS_OFFSET})"
    return f"({2**52} + {cents} % {2**_LOW_BITS}) * pow(2, shiftright({cents}, {_LOW_BITS}))"


def _rank_key_to_amount(key: Sql) -> Sql:
    # The mantissa is in [1, 1.5), so its logarithm stays safely below the next integer.
    exponent = f"(floor(log2({key}) + 0.25D) - 52)"
    low_bits = f"CAST({key} / pow(2, {exponent}) AS BIGINT) - {2**52}"
    cents = f"shiftleft({exponent}, {_LOW_BITS}) + {low_bits} - {_CENTS_OFFSET}"
    return f"CAST(({cents}) * 0.01 AS DECIMAL(18, 2))"


def approx_amount_quantiles(
    df: DataFrame,
    group_column: str,
    amount_columns: Sequence[str],
    percentiles: Sequence[int] = PERCENTILES,
) -> DataFrame:
    """Percentiles of decimal(18,2) columns per group. Each is an amount that really occurs."""
    probabilities = literal([percentile / 100 for percentile in percentiles])
    quantile_structs = (
        record(
            column_name=literal(name),
            value_count=f"count({name})",
            found=f"percentile_approx({_amount_to_rank_key(name)}, {probabilities}, {RANK_ACCURACY})",
        )
        for name in amount_columns
    )
    return (
        df.groupBy(group_column)
        .agg(expr(explode_structs(quantile_structs)))
        .selectExpr(
            group_column,
            "column_name",
            "value_count",
            "posexplode(found) AS (nth, rank_key)",
        )
        .selectExpr(
            group_column,
            "column_name",
            f"{literal(list(percentiles))}[nth] AS pct",
            "value_count",
            f"{_rank_key_to_amount('rank_key')} AS amount",
        )
    )
