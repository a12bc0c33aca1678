"""Query entry points that run the log reports on a directory of Parquet tables.

If ``warehouse`` is given, a query reads the tables that loads published to that directory.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from dimwright.model.control import (
    CONNECTION_CONFIG,
    DEFAULT_RUN_TIME,
    EXECUTION_LOG,
    LOG_EVENTS,
)
from dimwright.monitoring import reports, runs
from dimwright.operators.events import collapse_step_events
from dimwright.plans.published import current_table, current_tables


def run_log(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Collapse the appended start and end events into an execution log with one row per step."""
    return collapse_step_events(current_table(spark, data_dir, warehouse, LOG_EVENTS))


def run_durations(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Return the elapsed seconds and throughput of each logged step."""
    return runs.run_durations(current_table(spark, data_dir, warehouse, EXECUTION_LOG))


def run_summaries(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Return each run's row counts and failed procedure, if any."""
    return runs.run_summaries(current_table(spark, data_dir, warehouse, EXECUTION_LOG))


def failure_streaks(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Return each job's streaks of unsuccessful runs and their recovery timestamps."""
    return runs.failure_streaks(
        current_table(spark, data_dir, warehouse, EXECUTION_LOG)
    )


def daily_load_volume(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Return insert and update counts per connection and day."""
    return reports.daily_load_volume(
        current_table(spark, data_dir, warehouse, EXECUTION_LOG)
    )


def failure_causes(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Aggregate failed steps by normalized error message."""
    return reports.failure_causes(
        current_table(spark, data_dir, warehouse, EXECUTION_LOG)
    )


def connection_freshness(
    spark: SparkSession,
    data_dir: str,
    *,
    run_time: datetime = DEFAULT_RUN_TIME,
    warehouse: str | None = None,
) -> DataFrame:
    """Return each connection's last successful load and count jobs with none in the past week."""
    log_df, connections_df = current_tables(
        spark, data_dir, warehouse, EXECUTION_LOG, CONNECTION_CONFIG
    )
    return reports.connection_freshness(log_df, connections_df, run_time)


def extract_volume_anomalies(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Return extracts whose row count is under half or over twice the job's recent median."""
    log_df = current_table(spark, data_dir, warehouse, EXECUTION_LOG)
    return reports.extract_volume_anomalies(log_df)
