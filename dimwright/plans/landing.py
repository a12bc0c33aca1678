"""Load raw extracts delivered as unvalidated strings.

Landing rows have the staging columns as strings, a ``landing_id`` in arrival order and a
``batch_id``. Batch validation rejects a whole batch if any row is invalid; a quarantine load
rejects only the invalid rows.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, format_string, when

from dimwright.model import control
from dimwright.model.control import FAILED, SUCCESS
from dimwright.model.dimension import DimensionSpec
from dimwright.operators.constraints import (
    conform_schema,
    cast_to_schema,
    with_invalid_flag,
)
from dimwright.operators.latest import get_latest_rows
from dimwright.operators.merge import ACTION, INSERT, MATCH_KEY, UNCHANGED, UPDATE
from dimwright.operators.skew import lookup_join
from dimwright.plans.load import Upstream, extract_to_staging, merge_from_staging
from dimwright.plans.warehouse import Warehouse
from dimwright.session import run_concurrently
from dimwright.sources.scratch import materialize
from dimwright.sources.stored import PlainTable

GATE, LANDING = "gate", "landing"
QUARANTINED = "QUARANTINED"
SUPERSEDED = "SUPERSEDED"


def validate_batches(landing_df: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Return each batch's validation status and counts of rows, invalid rows and duplicate keys."""
    status_expr = f"IF(faulty_rows + repeated_ids = 0, '{SUCCESS}', '{FAILED}')"
    return (
        with_invalid_flag(landing_df, spec.staging)
        .groupBy("batch_id", spec.match_key().alias("id"))
        .agg(count("*").alias("copies"), count_if("is_faulty").alias("faulty"))
        .groupBy("batch_id")
        .agg(
            F.sum("copies").alias("row_count"),
            F.sum("faulty").alias("faulty_rows"),
            expr("count_if(id IS NOT NULL AND copies > 1) AS repeated_ids"),
        )
        .withColumn("status", expr(status_expr))
    )


def stage_valid_batches(warehouse: Warehouse, landing_df: DataFrame) -> DataFrame:
    """Stage the batches that pass validation, then log and return the result for every batch.

    All batches are validated in one pass. Valid batches overwrite the warehouse's
    ``staged_batches`` table, from which ``rows_staged`` is counted.
    """
    spec = warehouse.spec
    log = warehouse.journal.new_run()
    with log.step(GATE, control.START_STEP) as step:
        validation_df = materialize(validate_batches(landing_df, spec))
        is_valid = col("status") == SUCCESS
        valid_batches_df = validation_df.filter(is_valid).select("batch_id")
        valid_df = lookup_join(
            landing_df,
            valid_batches_df,
            "batch_id",
            spread_by=["landing_id"],
            how="inner",
        )
        valid_df = cast_to_schema(valid_df, spec.staging)
        staged_table = PlainTable(
            warehouse.spark, warehouse.path("staged_batches"), valid_df.schema
        )
        step.rows_affected = staged_table.replace(valid_df)
        error_message = format_string(
            "%d faulty rows, %d repeated ids", "faulty_rows", "repeated_ids"
        )
        log_entries_df = validation_df.select(
            "batch_id",
            "status",
            format_string("Batch %d", "batch_id").alias("step_name"),
            when(is_valid, col("row_count")).alias("rows_affected"),
            when(~is_valid, error_message).alias("error_message"),
        )
        log.record_all(GATE, log_entries_df, ["batch_id"])
    staged_counts_df = (
        staged_table.read().groupBy("batch_id").agg(count("*").alias("rows_staged"))
    )
    return validation_df.join(staged_counts_df, "batch_id", "left").fillna(
        {"rows_staged": 0}
    )


def _row_outcomes(
    landing_df: DataFrame,
    latest_df: DataFrame,
    quarantined_df: DataFrame,
    spec: DimensionSpec,
) -> DataFrame:
    """Return every landing row's outcome, given each key's latest valid row and merge action."""
    id_cols = ["landing_id", "batch_id", spec.business_key]
    keyed_df = landing_df.select(*id_cols, spec.match_key().alias(MATCH_KEY))
    actions_df = latest_df.selectExpr(
        MATCH_KEY, "landing_id AS winner", ACTION, "stored_key"
    )
    return (
        lookup_join(keyed_df, actions_df, MATCH_KEY, spread_by=["landing_id"])
        .join(
            quarantined_df.selectExpr("landing_id", "true AS set_aside"),
            "landing_id",
            "left",
        )
        .selectExpr(
            *id_cols,
            f"""CASE
                WHEN set_aside THEN '{QUARANTINED}'
                WHEN landing_id <> winner THEN '{SUPERSEDED}'
                ELSE {ACTION}
            END AS outcome""",
            "IF(set_aside, NULL, stored_key) AS stored_key",
        )
    )


def load_with_quarantine(
    warehouse: Warehouse, landing_df: DataFrame, run_time: datetime
) -> DataFrame:
    """Load the latest valid row per business key, and return the outcome of every landing row.

    Invalid rows are written as is to the warehouse's ``quarantine`` table with their violations.
    Like staging, that table holds only the latest run. A row's outcome is QUARANTINED, SUPERSEDED
    by a later row, or its merge action; ``stored_key`` is its surrogate key before the load.
    """
    spark, spec = warehouse.spark, warehouse.spec
    valid_df, invalid_df = conform_schema(landing_df, spec.staging)
    quarantine_table = PlainTable(
        spark, warehouse.path("quarantine"), invalid_df.schema
    )
    deduplicated_df = get_latest_rows(
        valid_df.withColumn(MATCH_KEY, spec.match_key()), [MATCH_KEY], ["landing_id"]
    )
    base_version = warehouse.dimension.current()
    log = warehouse.journal.new_run()
    with log.step(LANDING, control.START_STEP) as step:
        step.rows_affected, quarantined_count, latest_df = run_concurrently(
            spark,
            [
                landing_df.count,
                lambda: quarantine_table.replace(invalid_df),
                lambda: materialize(deduplicated_df),
            ],
        )
        staged_count = extract_to_staging(
            warehouse, Upstream(latest_df), use_local_source=True, log=log
        )
        merge_counts = merge_from_staging(warehouse, run_time, log=log)
        outcome_counts = {
            QUARANTINED: quarantined_count,
            SUPERSEDED: step.rows_affected - quarantined_count - staged_count,
            INSERT: merge_counts.inserts,
            UPDATE: merge_counts.updates,
            UNCHANGED: staged_count - merge_counts.total,
        }
        log.note(LANDING, outcome_counts)
    actions_df = warehouse.dimension.with_outcomes(latest_df, base_version)
    return _row_outcomes(landing_df, actions_df, quarantine_table.read(), spec)
