"""Model extract duration as a function of row count."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, regr_intercept, regr_slope

from dimwright.functions.temporal import seconds_between
from dimwright.monitoring.reports import IS_SUCCESSFUL_EXTRACT


def fit_extract_duration(execution_log: DataFrame) -> DataFrame:
    """Regress duration on row count per connection and predict the seconds for a million rows.

    Each connection needs at least two distinct row counts. The least-squares fit only aggregates
    a few sums, so skew towards one connection adds no cost beyond scanning its rows.
    """
    return (
        execution_log.filter(f"{IS_SUCCESSFUL_EXTRACT} AND end_time IS NOT NULL")
        .withColumn(
            "seconds", expr(seconds_between("start_time", "end_time")).cast("double")
        )
        .groupBy("config_id")
        .agg(
            count("*").alias("extracts"),
            regr_intercept("seconds", "rows_affected").alias("base_seconds"),
            regr_slope("seconds", "rows_affected").alias("seconds_per_row"),
            expr("min(rows_affected) < max(rows_affected) AS sizes_vary"),
        )
        .filter("sizes_vary")
        .drop("sizes_vary")
        .withColumn(
            "seconds_for_million", expr("base_seconds + seconds_per_row * 1000000")
        )
    )
