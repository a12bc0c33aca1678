"""Reconstruct runs and failure streaks from an execution log that has no run id.

Runs within a job are sequential and ordered by ``log_id``. The log can be heavily skewed toward
one job, so rows are processed in blocks rather than in a single window partition per job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, min_by

from dimwright.functions.temporal import second_boundaries, whole_second_text
from dimwright.model import control
from dimwright.model.control import EXTRACT, FAILED, LOAD, STARTED, SUCCESS
from dimwright.operators.sequences import with_nearest_non_null

_IS_RUN_START = (
    f"(procedure_name = '{control.MASTER}' AND step_name = '{control.RUN_STEP}')"
)


def run_durations(log_df: DataFrame) -> DataFrame:
    """Return each step's duration in whole seconds and throughput in rows per second."""
    elapsed = expr(second_boundaries("start_time", "end_time"))
    return log_df.withColumn("elapsed_seconds", elapsed).selectExpr(
        "log_id",
        "procedure_name",
        "step_name",
        "status",
        f"{whole_second_text('start_time')} AS started",
        "elapsed_seconds",
        "IF(elapsed_seconds > 0, rows_affected / elapsed_seconds, NULL) AS rows_per_second",
    )


def run_summaries(log_df: DataFrame) -> DataFrame:
    """Return one row per run with step counts, row counts and the innermost failed procedure."""
    steps_df = with_nearest_non_null(
        log_df.filter(col("procedure_name") != control.CONFIGURE),
        "job_id",
        "log_id",
        f"IF({_IS_RUN_START}, log_id, NULL)",
        "run_log_id",
    )
    agg_exprs = (
        "max(IF(log_id = run_log_id, status, NULL)) AS status",
        "max(IF(log_id = run_log_id, start_time, NULL)) AS start_time",
        "count(*) AS step_count",
        f"count_if(status = '{STARTED}') AS open_steps",
        f"count_if(step_name = '{control.EXTRACT_STEP}') = 0 AS extract_skipped",
        f"sum(IF(procedure_name = '{EXTRACT}', rows_affected, NULL)) AS rows_extracted",
        f"sum(IF(procedure_name = '{LOAD}', rows_affected, NULL)) AS rows_loaded",
        f"max_by(procedure_name, IF(status = '{FAILED}', log_id, NULL)) AS failed_procedure",
    )
    run_steps_df = steps_df.filter("run_log_id IS NOT NULL")
    return run_steps_df.groupBy("run_log_id", "job_id").agg(*map(expr, agg_exprs))


def failure_streaks(log_df: DataFrame) -> DataFrame:
    """Return each job's streaks of consecutive unsuccessful runs and their recovery timestamps.

    Runs are grouped into streaks by the next successful run of the same job.
    """
    runs_df = with_nearest_non_null(
        log_df.filter(_IS_RUN_START),
        "job_id",
        "log_id",
        f"IF(status = '{SUCCESS}', struct(log_id, end_time), NULL)",
        "recovery",
        following=True,
    )
    return (
        runs_df.filter(col("status") != SUCCESS)
        .groupBy("job_id", col("recovery.log_id").alias("recovery_id"))
        .agg(
            F.min("log_id").alias("first_log_id"),
            min_by("start_time", "log_id").alias("began_at"),
            count("*").alias("run_count"),
            count_if(col("status") == STARTED).alias("abandoned_runs"),
            F.max("recovery.end_time").alias("recovered_at"),
        )
        .drop("recovery_id")
    )
