"""Failure drills that show the state left by a failed load. Run them on a copy of a warehouse."""

from __future__ import annotations

from contextlib import suppress
from datetime import datetime, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from dimwright.functions.comparison import differs_exactly
from dimwright.functions.sql import any_of, literal
from dimwright.plans.configure import configure_connections
from dimwright.plans.load import Upstream, run_load
from dimwright.plans.warehouse import Warehouse
from dimwright.sources.connections import UnusableConnectionError, is_active_and_named
from dimwright.sources.dimension_table import DimensionTable
from dimwright.sources.scratch import materialize
from dimwright.sources.versions import Version

_MISSING_CONNECTION = "No Such Connection"


class InjectedFailure(RuntimeError):
    """Raised by a drill to simulate a failure."""


class _FailingDimension(DimensionTable):
    """A dimension table that fails after all data is written but before it is published."""

    def publish(self, after, folders, **marks):
        raise InjectedFailure("Stopped by a drill just before publishing")


def audit_drill(
    warehouse: Warehouse, upstream: Upstream, run_time: datetime
) -> DataFrame:
    """Run a full load, a load without an extract and a failing load, and return the audit trail."""
    run_load(warehouse, upstream, run_time=run_time, use_local_source=True)
    run_load(warehouse, run_time=run_time, skip_extract=True)
    with suppress(UnusableConnectionError):
        run_load(
            warehouse, upstream, run_time=run_time, connection_name=_MISSING_CONNECTION
        )
    return warehouse.journal.audit_trail()


def _measure_load_effect(warehouse: Warehouse, base_version: Version) -> DataFrame:
    """Return one row of table counts, with dimension inserts and updates since ``base_version``."""
    spec, table = warehouse.spec, warehouse.dimension
    surrogate_key = spec.surrogate_key
    if table.current().folders == base_version.folders:
        # Published folders are immutable, so there is nothing to compare.
        change_flags_df = table.read().selectExpr(
            surrogate_key, "false AS inserted", "false AS updated"
        )
    else:
        is_changed = any_of(
            differs_exactly(f"old.{c}", f"new.{c}") for c in spec.target.names
        )
        is_new = f"old.{spec.business_key} IS NULL"
        joined_df = (
            table.read()
            .alias("new")
            .join(table.read(base_version).alias("old"), surrogate_key, "left")
        )
        change_flags_df = joined_df.selectExpr(
            surrogate_key,
            f"{is_new} AS inserted",
            f"NOT {is_new} AND {is_changed} AS updated",
        )
    staged_df = warehouse.staging.read().selectExpr("true AS staged")
    return change_flags_df.unionByName(staged_df, allowMissingColumns=True).selectExpr(
        "count(staged) AS staging_rows",
        "count(inserted) AS dimension_rows",
        f"count(DISTINCT {surrogate_key}) AS distinct_keys",
        "count_if(inserted) AS inserts",
        "count_if(updated) AS updates",
    )


def restart_drill(
    warehouse: Warehouse, upstream: Upstream, run_time: datetime
) -> DataFrame:
    """Fail a load just before it publishes, resume it from staging, then rerun it in full.

    Run times are an hour apart, and each attempt reopens the warehouse. Returns one row per attempt
    with the resulting table counts and the number of rows inserted and updated.
    """
    attempt_metrics = []
    for attempt, (inject_failure, skip_extract) in enumerate(
        [(True, False), (False, True), (False, False)]
    ):
        base_version = warehouse.dimension.current()
        reopened = Warehouse(warehouse.spark, warehouse.root, warehouse.spec)
        if inject_failure:
            table = warehouse.dimension
            reopened.dimension = _FailingDimension(table.spark, table.root, table.spec)
        succeeded = False
        with suppress(InjectedFailure):
            run_load(
                reopened,
                upstream,
                run_time=run_time + timedelta(hours=attempt),
                use_local_source=True,
                skip_extract=skip_extract,
            )
            succeeded = True
        outcome_cols = lit(attempt + 1).alias("attempt"), lit(succeeded).alias(
            "succeeded"
        )
        attempt_metrics.append(
            _measure_load_effect(warehouse, base_version).select(*outcome_cols, "*")
        )
    return reduce(DataFrame.union, attempt_metrics)


def _measure_warehouse_state(
    warehouse: Warehouse, name: str, run_time: datetime
) -> DataFrame:
    """Return one row of metrics for the current state of the warehouse tables."""
    spec = warehouse.spec
    is_selected = is_active_and_named(name)
    non_null_count = " + ".join(
        f"int({column} IS NOT NULL)" for column in spec.staging.names
    )
    is_current_run = f"{spec.load_stamp} <=> {literal(run_time)}"
    tables = [
        warehouse.connections.read().selectExpr(
            f"{is_selected} AS chosen", "config_id", "linked_server_name AS alias"
        ),
        warehouse.staging.read().selectExpr(f"{non_null_count} AS filled"),
        warehouse.dimension.read().selectExpr(f"{is_current_run} AS fresh"),
        warehouse.journal.read().select("log_id"),
    ]
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), tables
    ).selectExpr(
        "max(IF(chosen, config_id, NULL)) AS config_id",
        "max(IF(chosen, alias, NULL)) AS linked_server_name",
        "count(alias) AS aliases",
        "coalesce(sum(filled), 0) AS staged_values",
        "count(fresh) AS dimension_rows",
        "count_if(fresh) AS written_rows",
        "count(log_id) AS log_rows",
    )


def new_connection_drill(
    warehouse: Warehouse, upstream: Upstream, name: str, run_time: datetime
) -> DataFrame:
    """Attempt a load with an unconfigured connection, configure it, then retry the load.

    Returns one row per step with its success flag and the resulting table metrics.
    """
    load = partial(
        run_load, warehouse, upstream, run_time=run_time, connection_name=name
    )
    configure = partial(
        configure_connections,
        warehouse.connections,
        warehouse.journal,
        run_time,
        name=name,
    )
    step_metrics = []
    for step_no, step in enumerate([load, configure, load], start=1):
        succeeded = False
        with suppress(UnusableConnectionError):
            step()
            succeeded = True
        outcome_cols = lit(step_no).alias("step_no"), lit(succeeded).alias("succeeded")
        step_metrics.append(
            materialize(_measure_warehouse_state(warehouse, name, run_time)).select(
                *outcome_cols, "*"
            )
        )
    return reduce(DataFrame.union, step_metrics)
