"""Metrics for evaluating a load, collected from the report jobs."""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame

from dimwright.functions.sql import literal, explode_structs, record
from dimwright.monitoring.queries import daily_load_volume
from dimwright.operators.queries import (
    lookup_by_active,
    lookup_by_income,
    lookup_by_segment,
)
from dimwright.plans.warehouse import Warehouse
from dimwright.profiling.queries import profile_datasets
from dimwright.quality.queries import health_report
from dimwright.sources.scratch import materialize

HEALTH_REPORT = "health_report"


def compute_warehouse_metrics(
    warehouse: Warehouse, data_dir: str, run_time: datetime, name: str
) -> DataFrame:
    """Return current customer warehouse metrics: ``report``, ``item`` and value column ``name``.

    The metrics cover health check results, table sizes, lookup row counts and logged load volumes.
    The full health report is also published to the warehouse.
    """
    job_args = (warehouse.spark, data_dir)
    root = warehouse.root
    health_df = health_report(
        *job_args,
        warehouse=root,
        run_time=run_time,
        output_dir=warehouse.path(HEALTH_REPORT),
    )
    totals_expr = explode_structs(
        record(item=literal(metric), total=f"coalesce(sum({metric}), 0)")
        for metric in ("loads", "inserts", "updates")
    )
    datasets_df = profile_datasets(*job_args, warehouse=root)
    metric_dfs = [
        health_df.selectExpr("'health'", "string(check_number)", "observed"),
        datasets_df.selectExpr("'datasets'", "table_name", "row_count"),
        daily_load_volume(*job_args, warehouse=root).selectExpr(
            "'volume'", totals_expr
        ),
    ]
    for lookup in (lookup_by_segment, lookup_by_active, lookup_by_income):
        result_df = lookup(*job_args, warehouse=root)
        metric_dfs.append(
            result_df.selectExpr("'lookup'", literal(lookup.__name__), "count(*)")
        )
    return materialize(reduce(DataFrame.union, metric_dfs).toDF("report", "item", name))
