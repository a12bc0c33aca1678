"""Volume, freshness and failure reports across all scheduled loads."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    get,
    regexp_extract,
    regexp_replace,
    size,
    sort_array,
)

from dimwright.functions.sql import literal
from dimwright.model.control import COUNTS_STEP, EXTRACT, FAILED, LOAD, MASTER, SUCCESS
from dimwright.operators.sequences import with_preceding_values

IS_SUCCESSFUL_EXTRACT = f"procedure_name = '{EXTRACT}' AND status = '{SUCCESS}' AND rows_affected IS NOT NULL"
_IS_SUCCESSFUL_LOAD = f"procedure_name = '{LOAD}' AND status = '{SUCCESS}'"

_COUNTS_PATTERN = r"\A" + COUNTS_STEP.replace("%d", "([0-9]{1,10})") + r"\z"

# (pattern, replacement) pairs, applied in order, that normalize messages with the same root cause:
# strip the prefixes added by callers, then mask quoted values and numbers.
_MESSAGE_REPLACEMENTS = (
    (r"\A(?:[A-Za-z0-9_]++ failed: )++", ""),
    ("'[^']*+'", "?"),
    ("[0-9]+", "#"),
)


def daily_load_volume(log_df: DataFrame) -> DataFrame:
    """Sum inserts and updates per connection and day, parsed from successful loads' step names."""
    inserts, updates = (
        regexp_extract("step_name", _COUNTS_PATTERN, group).try_cast("long")
        for group in (1, 2)
    )
    return (
        log_df.filter(_IS_SUCCESSFUL_LOAD)
        .filter(col("step_name").rlike(_COUNTS_PATTERN))
        .withColumns({"inserts": inserts, "updates": updates})
        .groupBy("config_id", col("start_time").cast("date").alias("load_day"))
        .agg(
            count("*").alias("loads"),
            F.sum("inserts").alias("inserts"),
            F.sum("updates").alias("updates"),
            expr("count_if(inserts + updates = 0) AS idle_loads"),
        )
    )


def failure_causes(log_df: DataFrame) -> DataFrame:
    """Aggregate failed steps by normalized error message."""
    cause = expr("coalesce(error_message, '')")
    for pattern, replacement in _MESSAGE_REPLACEMENTS:
        cause = regexp_replace(cause, pattern, replacement)
    return (
        log_df.filter(col("status") == FAILED)
        .groupBy(cause.alias("cause"))
        .agg(
            count("*").alias("failed_steps"),
            count_if(col("procedure_name") == MASTER).alias("failed_runs"),
            count_distinct("job_id").alias("jobs"),
            F.min("start_time").alias("first_seen"),
            F.max("start_time").alias("last_seen"),
        )
    )


def connection_freshness(
    log_df: DataFrame,
    connections_df: DataFrame,
    as_of: datetime,
    stale_after: timedelta = timedelta(days=7),
) -> DataFrame:
    """Return each connection's last successful load time and number of stale jobs."""
    is_stale = f"loaded IS NULL OR loaded < {literal(as_of - stale_after)}"
    job_stats_df = (
        log_df.groupBy("config_id", "job_id")
        .agg(expr(f"max(IF({_IS_SUCCESSFUL_LOAD}, end_time, NULL)) AS loaded"))
        .groupBy("config_id")
        .agg(
            count("*").alias("jobs"),
            expr(f"count_if({is_stale}) AS stale_jobs"),
            F.max("loaded").alias("last_success"),
        )
    )
    config_df = connections_df.select("config_id", "connection_name", "is_active")
    return config_df.join(job_stats_df, "config_id", "left").fillna(
        {"jobs": 0, "stale_jobs": 0}
    )


def extract_volume_anomalies(
    log_df: DataFrame, window_size: int = 5, factor: int = 2
) -> DataFrame:
    """Return extracts whose row count is over ``factor`` times above or below the job's baseline.

    The baseline is the median of the job's previous ``window_size`` extracts (the upper median for
    an even window). Extracts without a full window of history are skipped.
    """
    extracts_df = with_preceding_values(
        log_df.filter(IS_SUCCESSFUL_EXTRACT),
        "job_id",
        "log_id",
        "rows_affected",
        window_size,
        "recent",
    )
    return (
        extracts_df.filter(size("recent") == window_size)
        .withColumn("usual_rows", get(sort_array("recent"), window_size // 2))
        .selectExpr(
            "log_id",
            "job_id",
            "start_time",
            "rows_affected",
            "usual_rows",
            f"CASE WHEN rows_affected * {factor}BD < usual_rows THEN 'drop'"
            f" WHEN rows_affected > usual_rows * {factor}BD THEN 'spike' END AS anomaly",
        )
        .filter("anomaly IS NOT NULL")
    )
