"""Recompute derived columns, which the merge does not refresh for unchanged rows."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from dimwright.functions.sql import any_of, names_where
from dimwright.model.dimension import DimensionSpec
from dimwright.operators.merge import ACTION, UPDATE, computed_column_exprs
from dimwright.plans.warehouse import Warehouse

REPAIR = "repair"


def repaired_rows(
    dimension_df: DataFrame, spec: DimensionSpec, run_time: datetime
) -> DataFrame:
    """Recompute rows with stale or incorrect derived columns, listed in ``repaired_columns``."""
    mismatch_conditions = {
        rule.name: rule.mismatch(run_time) for rule in spec.derivations
    }
    return (
        dimension_df.filter(any_of(mismatch_conditions.values()))
        .withColumn("repaired_columns", F.expr(names_where(mismatch_conditions)))
        .withColumns(
            {
                name: F.expr(expr)
                for name, expr in computed_column_exprs(spec, run_time).items()
            }
        )
    )


def run_repair(warehouse: Warehouse, run_time: datetime) -> DataFrame:
    """Publish the dimension with corrected derived columns and return the updated rows."""
    base_version = warehouse.dimension.current()
    repaired_df = repaired_rows(
        warehouse.dimension.read(base_version), warehouse.spec, run_time
    )
    with warehouse.journal.new_run().step(REPAIR, "Recompute Derived Columns") as step:
        changes_df = repaired_df.drop("repaired_columns").withColumn(
            ACTION, lit(UPDATE)
        )
        step.rows_affected = warehouse.dimension.apply(changes_df, base_version).updates
    return repaired_df
