"""Dry-run reports that show what a load would change and why, without writing any data."""

from __future__ import annotations

from dataclasses import replace
from itertools import starmap

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, col, format_string, inline_outer

from dimwright.functions.comparison import differs_exactly, normalize_key
from dimwright.functions.sql import (
    Sql,
    any_of,
    literal,
    names_where,
    explode_structs,
    record,
    values_where,
)
from dimwright.functions.text import as_text
from dimwright.model.control import COUNTS_STEP
from dimwright.model.dimension import ComparisonMode, DimensionSpec
from dimwright.operators import merge
from dimwright.operators.merge import MATCH_KEY, incoming, join_on_business_key, stored


def _diff_conditions(columns: list[str]) -> dict[str, Sql]:
    return {name: differs_exactly(stored(name), incoming(name)) for name in columns}


def column_changes(
    dim_df: DataFrame, source_df: DataFrame, spec: DimensionSpec
) -> DataFrame:
    """Return one row per copied value that differs between matched dimension and source rows.

    A change is 'triggering' if it causes an update, 'cosmetic' if the comparison mode ignores it
    and 'untracked' if its column is not compared. ``is_written`` is true if the change would be
    written to the dimension, which happens when any column in the row triggers an update.
    """
    diff_conditions = _diff_conditions(spec.copied)

    def build_change_struct(name: str) -> Sql:
        data_type = spec.target[name].data_type
        ignored_kind = "cosmetic" if name in spec.tracked else "untracked"
        return record(
            column_name=literal(name),
            old_value=as_text(stored(name), data_type),
            new_value=as_text(incoming(name), data_type),
            change_kind=f"IF({merge.triggers_update(name, spec)}, 'triggering', '{ignored_kind}')",
        )

    changes = values_where(
        (build_change_struct(name), differs)
        for name, differs in diff_conditions.items()
    )
    return (
        join_on_business_key(dim_df, source_df, spec, "inner")
        .filter(any_of(diff_conditions.values()))
        .selectExpr(stored(spec.surrogate_key), f"{changes} AS changes")
        .withColumn("is_written", array_contains("changes.change_kind", "triggering"))
        .select(spec.surrogate_key, inline_outer("changes"), "is_written")
    )


def counts_by_comparison(
    dim_df: DataFrame, source_df: DataFrame, spec: DimensionSpec
) -> DataFrame:
    """Count a load's inserts and updates under default, case-sensitive and strict comparison.

    All three share one join, since case-sensitive matches are a subset of case-insensitive ones.
    """
    key = spec.target[spec.business_key]
    case_sensitive_keys = (
        normalize_key(side(key.name), key.data_type, True)
        for side in (stored, incoming)
    )
    is_new_case_sensitive = differs_exactly(*case_sensitive_keys)
    default_spec = replace(
        spec, comparison=ComparisonMode.DEFAULT, case_sensitive=False
    )
    variants = {
        "default": default_spec,
        "case_sensitive": replace(default_spec, case_sensitive=True),
        "strict": default_spec.comparing(ComparisonMode.STRICT),
    }

    def build_counts_struct(name: str, variant: DimensionSpec) -> Sql:
        is_new = is_new_case_sensitive if variant.case_sensitive else merge.is_new(spec)
        return record(
            comparison=literal(name),
            inserts=f"count_if({is_new})",
            updates=f"count_if(NOT {is_new} AND {merge.needs_update(variant)})",
        )

    return (
        join_on_business_key(
            dim_df.drop(MATCH_KEY), source_df.drop(MATCH_KEY), default_spec, "right"
        )
        .selectExpr(explode_structs(starmap(build_counts_struct, variants.items())))
        .withColumn("rows_affected", col("inserts") + col("updates"))
        .withColumn("step_name", format_string(COUNTS_STEP, "inserts", "updates"))
    )


def find_unstamped_changes(
    dim_df: DataFrame, source_df: DataFrame, spec: DimensionSpec
) -> DataFrame:
    """Return inserts and updates that a full load would apply but an incremental load would miss.

    Their modified timestamp is at or before the watermark (the dimension's latest load timestamp),
    so they changed upstream without a timestamp update. If any exist, incremental loads cannot
    replace full loads.
    """
    watermark = dim_df.agg(F.max(spec.load_stamp)).first()[0]
    pre_watermark_df = source_df.filter(
        f"{spec.modified_stamp} <= {literal(watermark)}"
    )
    update_conditions = {
        name: merge.triggers_update(name, spec) for name in spec.copied
    }
    is_new = merge.is_new(spec)
    return (
        join_on_business_key(dim_df, pre_watermark_df, spec, "right")
        .filter(any_of([is_new, *update_conditions.values()]))
        .selectExpr(
            incoming(spec.business_key),
            incoming(spec.modified_stamp),
            stored(spec.surrogate_key),
            f"IF({is_new}, array(), {names_where(update_conditions)}) AS changed_columns",
        )
    )


def snapshot_diff(
    old_df: DataFrame, new_df: DataFrame, spec: DimensionSpec
) -> DataFrame:
    """Return keys added, removed or changed between two full extracts, with the changed columns."""
    key = spec.business_key
    diff_conditions = _diff_conditions(
        [name for name in spec.staging.names if name != key]
    )
    is_added = merge.is_new(spec)
    is_removed = merge.is_missing_from_source(spec)
    return (
        join_on_business_key(old_df, new_df, spec, "full")
        .filter(any_of([is_added, is_removed, *diff_conditions.values()]))
        .selectExpr(
            f"coalesce({incoming(key)}, {stored(key)}) AS {key}",
            f"IF({is_added}, 'added', IF({is_removed}, 'removed', 'changed')) AS change_kind",
            f"IF({is_added} OR {is_removed}, array(), {names_where(diff_conditions)}) AS changed_columns",
        )
    )
