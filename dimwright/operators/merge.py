"""SCD Type 1 merge: insert new rows, overwrite changed rows and never delete.

Rows are joined on the business key, which is unique on both sides, so no join here can be skewed.
In a joined DataFrame, the dimension is aliased as ``stored`` and the source as ``incoming``.
"""

from __future__ import annotations

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from dimwright.functions.comparison import differs_exactly, differs_normalized
from dimwright.functions.sql import Sql, any_of, literal
from dimwright.model.control import COUNTS_STEP
from dimwright.model.dimension import ComparisonMode, DimensionSpec
from dimwright.operators.numbering import number_rows
from dimwright.sources.scratch import materialize_measured

MATCH_KEY = "match_key"
"""The normalized business key. A DataFrame with this column is assumed to be unique on it."""

ACTION = "merge_action"
INSERT = "INSERT"
UPDATE = "UPDATE"
UNCHANGED = "UNCHANGED"
RETAINED = "RETAINED"
IS_WRITTEN = f"{ACTION} IN ('{INSERT}', '{UPDATE}')"


class MergeCounts(NamedTuple):
    """The number of rows inserted and updated by a merge."""

    inserts: int
    updates: int

    @property
    def total(self) -> int:
        return self.inserts + self.updates

    @property
    def label(self) -> str:
        """The counts formatted for the execution log."""
        return COUNTS_STEP % self


def stored(name: str) -> Sql:
    """Qualify a column name with the dimension's join alias."""
    return f"stored.{name}"


def incoming(name: str) -> Sql:
    """Qualify a column name with the source's join alias."""
    return f"incoming.{name}"


def with_match_key(df: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Add the match key to rows whose business keys are already known to be unique."""
    return df if MATCH_KEY in df.columns else df.withColumn(MATCH_KEY, spec.match_key())


def with_validated_match_key(df: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Add the match key, and fail the job on null or duplicate keys.

    The check needs the same shuffle and sort as the join that follows, so it adds no shuffle. Spark
    also applies the limit of two rows per key before the shuffle, so an invalid source whose keys
    are all null or identical is never sent in full to a single task.
    """
    if MATCH_KEY in df.columns:
        return df
    key = spec.business_key
    row_number_expr = (
        f"row_number() OVER (PARTITION BY {MATCH_KEY} ORDER BY {MATCH_KEY})"
    )
    error_message = f"format_string('{key} is null or repeated: %s', {key})"
    return (
        with_match_key(df, spec)
        .withColumn("_copy", F.expr(row_number_expr))
        .filter("_copy <= 2")
        .filter(
            f"assert_true(_copy = 1 AND {key} IS NOT NULL, {error_message}) IS NULL"
        )
        .drop("_copy")
    )


def join_on_business_key(
    dimension: DataFrame, source: DataFrame, spec: DimensionSpec, how: str
) -> DataFrame:
    """Join the dimension (left) to the source (right) on the business key."""
    left = with_validated_match_key(dimension, spec)
    right = with_validated_match_key(source, spec)
    return left.alias("stored").join(right.alias("incoming"), MATCH_KEY, how)


def triggers_update(name: str, spec: DimensionSpec) -> Sql:
    """Build a predicate for whether a copied column triggers an update of a matched row."""
    if spec.comparison is ComparisonMode.OVERWRITE:
        return "true"
    if spec.comparison is ComparisonMode.STRICT:
        return differs_exactly(stored(name), incoming(name))
    if name not in spec.tracked:
        return "false"
    data_type = spec.target[name].data_type
    return differs_normalized(
        stored(name), incoming(name), data_type, spec.case_sensitive
    )


def needs_update(spec: DimensionSpec) -> Sql:
    """Build a predicate for matched rows that need an update, ignoring derived columns."""
    return any_of(triggers_update(name, spec) for name in spec.copied)


def is_new(spec: DimensionSpec) -> Sql:
    """Build a predicate for joined rows with no match in the dimension."""
    return f"({stored(spec.business_key)} IS NULL)"


def is_missing_from_source(spec: DimensionSpec) -> Sql:
    """Build a predicate for joined rows with no match in the source."""
    return f"({incoming(spec.business_key)} IS NULL)"


def merge_action(spec: DimensionSpec) -> Sql:
    """Build the action expression: INSERT, UPDATE, UNCHANGED, or RETAINED if not in the source."""
    return (
        f"CASE WHEN {is_new(spec)} THEN '{INSERT}' WHEN {is_missing_from_source(spec)} THEN '{RETAINED}'"
        f" WHEN {needs_update(spec)} THEN '{UPDATE}' ELSE '{UNCHANGED}' END"
    )


def _coalesce_business_key(spec: DimensionSpec) -> Sql:
    key = spec.business_key
    return f"coalesce({stored(key)}, {incoming(key)}) AS {key}"


def _filter_upserts(joined: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Filter to inserts and updates and add the merge action. Every row must have a source side."""
    upserts = joined.filter(f"{is_new(spec)} OR {needs_update(spec)}")
    return upserts.withColumn(
        ACTION, F.expr(f"IF({is_new(spec)}, '{INSERT}', '{UPDATE}')")
    )


def classify_changes(
    dimension: DataFrame, source: DataFrame, spec: DimensionSpec
) -> DataFrame:
    """Return each business key from either side with its existing surrogate key and action."""
    return join_on_business_key(dimension, source, spec, "full").selectExpr(
        _coalesce_business_key(spec),
        stored(spec.surrogate_key),
        f"{merge_action(spec)} AS {ACTION}",
    )


def merge_actions(
    dimension: DataFrame, source: DataFrame, spec: DimensionSpec
) -> DataFrame:
    """Return the business key and merge action of every row to insert or update."""
    joined = join_on_business_key(dimension, source, spec, "right")
    return _filter_upserts(joined, spec).selectExpr(
        _coalesce_business_key(spec), ACTION
    )


def action_counts() -> dict[str, Column]:
    """Return aggregate expressions that count ``inserts`` and ``updates`` by merge action."""
    action = col(ACTION)
    return {
        "inserts": count_if(action == INSERT),
        "updates": count_if(action == UPDATE),
    }


def map_columns(source: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Select the source columns that are copied unchanged to the dimension."""
    return source.selectExpr(spec.business_key, *spec.copied)


def with_derived(
    df: DataFrame, spec: DimensionSpec, as_of: datetime | Sql
) -> DataFrame:
    """Add or recompute the derived columns as of a fixed time or a timestamp column."""
    return df.withColumns({rule.name: rule.column(as_of) for rule in spec.derivations})


def derive_attributes(
    source: DataFrame, spec: DimensionSpec, as_of: datetime
) -> DataFrame:
    """Project source rows to the dimension schema, without the surrogate key or load timestamp."""
    generated_columns = (spec.surrogate_key, spec.load_stamp)
    columns = (name for name in spec.target.names if name not in generated_columns)
    return with_derived(source, spec, as_of).selectExpr(*columns)


def computed_column_exprs(spec: DimensionSpec, run_time: datetime) -> dict[str, Sql]:
    """Return SQL expressions for the derived columns and load timestamp of an upserted row."""
    derived = {rule.name: rule.sql(run_time) for rule in spec.derivations}
    return {**derived, spec.load_stamp: literal(run_time)}


def highest_key(dimension: DataFrame, spec: DimensionSpec) -> int:
    """Return the maximum surrogate key, or 0 if the dimension is empty."""
    return dimension.agg(F.max(spec.surrogate_key)).first()[0] or 0


def _join_with_new_keys(
    dimension: DataFrame,
    source: DataFrame,
    spec: DimensionSpec,
    how: str = "right",
    key_offset: int | None = None,
) -> DataFrame:
    """Join the dimension and source, assigning each new row a surrogate key in ``new_key``.

    Only the new business keys are sorted for numbering; full rows are shuffled once, by the join.
    """
    offset = highest_key(dimension, spec) if key_offset is None else key_offset
    keyed_dim = with_match_key(dimension, spec)
    keyed_source = with_match_key(source, spec)
    unmatched = keyed_source.select(MATCH_KEY).join(
        keyed_dim.select(MATCH_KEY), MATCH_KEY, "left_anti"
    )
    new_keys, _ = number_rows(unmatched, [MATCH_KEY], "new_key", offset)
    numbered = with_validated_match_key(source, spec).join(new_keys, MATCH_KEY, "left")
    return join_on_business_key(dimension, numbered, spec, how)


def _coalesce_surrogate_key(spec: DimensionSpec) -> Sql:
    return f"coalesce({stored(spec.surrogate_key)}, new_key) AS {spec.surrogate_key}"


def _to_dimension_rows(
    joined: DataFrame,
    spec: DimensionSpec,
    run_time: datetime,
    surrogate_key: Sql,
    *leading_columns: str,
) -> DataFrame:
    """Project joined rows to the dimension schema, using source values and any existing keys."""
    computed = computed_column_exprs(spec, run_time)
    projected = joined.selectExpr(
        *leading_columns,
        surrogate_key,
        _coalesce_business_key(spec),
        *map(incoming, spec.copied),
    )
    columns = (
        f"{computed[name]} AS {name}" if name in computed else name
        for name in spec.target.names
    )
    return projected.selectExpr(*leading_columns, *columns)


def assign_surrogate_keys(
    dimension: DataFrame, source: DataFrame, spec: DimensionSpec
) -> DataFrame:
    """Return each source row's surrogate key, assigning new keys in match key order."""
    return _join_with_new_keys(dimension, source, spec).selectExpr(
        incoming(spec.business_key),
        _coalesce_surrogate_key(spec),
        f"{is_new(spec)} AS is_new",
    )


def changed_rows(
    dimension: DataFrame,
    source: DataFrame,
    spec: DimensionSpec,
    run_time: datetime,
    key_offset: int | None = None,
) -> DataFrame:
    """Return the inserted and updated rows with their post-merge values and merge action.

    New surrogate keys start after ``key_offset``, which defaults to the dimension's maximum key.
    The tables are joined once and the changed rows are materialized; only the inserts are then
    sorted for numbering.
    """
    key = spec.surrogate_key
    upserts = _filter_upserts(
        join_on_business_key(dimension, source, spec, "right"), spec
    )
    changes, metrics = materialize_measured(
        _to_dimension_rows(upserts, spec, run_time, stored(key), ACTION),
        **action_counts(),
    )
    if not metrics["inserts"]:
        return changes
    offset = highest_key(dimension, spec) if key_offset is None else key_offset
    inserts = with_match_key(changes.filter(col(ACTION) == INSERT), spec)
    numbered, _ = number_rows(inserts, [MATCH_KEY], key, offset)
    return changes.filter(col(ACTION) == UPDATE).unionByName(numbered.drop(MATCH_KEY))


def initial_load_rows(
    source: DataFrame, spec: DimensionSpec, run_time: datetime, key_offset: int = 0
) -> DataFrame:
    """Return ``changed_rows`` for an empty dimension. All rows are new, so only keys are sorted."""
    keys = with_match_key(source, spec).select(MATCH_KEY)
    new_keys, _ = number_rows(keys, [MATCH_KEY], spec.surrogate_key, key_offset)
    computed = {
        name: F.expr(expr)
        for name, expr in computed_column_exprs(spec, run_time).items()
    }
    return (
        with_validated_match_key(source, spec)
        .select(MATCH_KEY, spec.business_key, *spec.copied)
        .join(new_keys, MATCH_KEY, "left")
        .withColumns(computed)
        .selectExpr(f"'{INSERT}' AS {ACTION}", *spec.target.names)
    )


def inserted_rows(
    dimension: DataFrame, source: DataFrame, spec: DimensionSpec, run_time: datetime
) -> DataFrame:
    """Return the rows that the merge inserts."""
    inserts = _join_with_new_keys(dimension, source, spec).filter(is_new(spec))
    return _to_dimension_rows(inserts, spec, run_time, _coalesce_surrogate_key(spec))


def updated_rows(
    dimension: DataFrame, source: DataFrame, spec: DimensionSpec, run_time: datetime
) -> DataFrame:
    """Return the rows that the merge updates, with their post-merge values."""
    updates = join_on_business_key(dimension, source, spec, "inner").filter(
        needs_update(spec)
    )
    return _to_dimension_rows(updates, spec, run_time, stored(spec.surrogate_key))


def unmodified_rows(
    dimension: DataFrame, source: DataFrame, spec: DimensionSpec
) -> DataFrame:
    """Return the dimension rows that are unchanged or missing from the source, as stored."""
    joined = join_on_business_key(dimension, source, spec, "left")
    unmodified = joined.filter(
        f"{is_missing_from_source(spec)} OR NOT {needs_update(spec)}"
    )
    return unmodified.selectExpr(*map(stored, spec.target.names))


def scd1_merge(
    dimension: DataFrame, source: DataFrame, spec: DimensionSpec, run_time: datetime
) -> DataFrame:
    """Return the full merged dimension with each row's action, using a single full outer join.

    Nothing is published; ``DimensionTable.merge`` does that, and writes only the changed rows.
    """
    computed = computed_column_exprs(spec, run_time)
    return (
        _join_with_new_keys(dimension, source, spec, "full")
        .withColumn(ACTION, F.expr(merge_action(spec)))
        .selectExpr(
            ACTION,
            _coalesce_surrogate_key(spec),
            _coalesce_business_key(spec),
            *(
                f"IF({IS_WRITTEN}, {incoming(c)}, {stored(c)}) AS {c}"
                for c in spec.copied
            ),
            *map(stored, computed),
        )
        .withColumns(
            {
                c: F.expr(f"IF({IS_WRITTEN}, {expr}, {c})")
                for c, expr in computed.items()
            }
        )
        .selectExpr(ACTION, *spec.target.names)
    )
