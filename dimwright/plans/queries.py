"""Entry points for running load jobs on a folder of Parquet tables.

Each job stores its warehouse in ``output_dir``, by default a new folder under
``spark.checkpoint.dir``. A new warehouse is seeded from the staging, dimension or connection table
in ``data_dir``, which is treated as read-only.

Remote extracts use the named connection as configured in the warehouse. With ``exports_url`` they
read that database's Parquet exports (see ``ParquetExports``) instead of using JDBC.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from dimwright.model.control import (
    CONNECTION_CONFIG,
    DEFAULT_CONNECTION,
    DEFAULT_REMOTE_TABLE,
    DEFAULT_RUN_TIME,
)
from dimwright.model.customer import (
    CUSTOMER,
    CUSTOMER_FEED,
    CUSTOMER_LANDING,
    DIM_CUSTOMER,
    SOURCE_CUSTOMER,
    STAGING_CUSTOMER,
)
from dimwright.model.dimension import ComparisonMode
from dimwright.operators.merge import changed_rows
from dimwright.plans import configure, drills, landing
from dimwright.plans.backfill import run_backfill
from dimwright.plans.incremental import run_incremental_load
from dimwright.plans.repair import run_repair
from dimwright.plans.report import compute_warehouse_metrics
from dimwright.plans.warehouse import Warehouse
from dimwright.sources.scratch import resolve_output_folder
from dimwright.sources.stored import PlainTable
from dimwright.sources.tables import read_complete, read_delivered, table_path


def _open_warehouse(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    *,
    with_dimension: bool = True,
    with_staging: bool = False,
    with_connections: bool = False,
) -> Warehouse:
    """Open the customer warehouse and seed uninitialized tables from ``data_dir``."""
    warehouse = Warehouse(
        spark, resolve_output_folder(spark, output_dir, "warehouse"), CUSTOMER
    )
    if with_dimension and not warehouse.dimension.current().number:
        warehouse.dimension.adopt(table_path(data_dir, DIM_CUSTOMER))
    if with_staging and not warehouse.staging.current().number:
        warehouse.staging.adopt(table_path(data_dir, STAGING_CUSTOMER))
    if with_connections and not warehouse.connections.current().number:
        warehouse.connections.adopt(table_path(data_dir, CONNECTION_CONFIG))
    return warehouse


def extract_local(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the local source table with its declared schema."""
    return read_complete(spark, table_path(data_dir, SOURCE_CUSTOMER), SOURCE_CUSTOMER)


def publish_dimension(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Publish the dimension in its storage layout, compact it, and read it back."""
    table = _open_warehouse(spark, data_dir, output_dir, with_dimension=False).dimension
    table.replace(read_delivered(spark, data_dir, DIM_CUSTOMER))
    table.compact()
    return table.read()


def merge_changed_rows(
    spark: SparkSession,
    data_dir: str,
    *,
    run_time: datetime = DEFAULT_RUN_TIME,
    output_dir: str | None = None,
) -> DataFrame:
    """Write a load's inserted and updated rows for downstream consumers, and return them."""
    dimension_df = read_delivered(spark, data_dir, DIM_CUSTOMER)
    source_df = read_delivered(spark, data_dir, SOURCE_CUSTOMER)
    changes_df = changed_rows(dimension_df, source_df, CUSTOMER, run_time)
    table = PlainTable(
        spark,
        resolve_output_folder(spark, output_dir, "changed-rows"),
        changes_df.schema,
    )
    table.replace(changes_df)
    return table.read()


def backfill_daily_loads(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Backfill one nightly load per day of the change feed, and return the dimension."""
    warehouse = _open_warehouse(spark, data_dir, output_dir)
    run_backfill(warehouse, read_delivered(spark, data_dir, CUSTOMER_FEED))
    return warehouse.dimension.read()


def repair_derived_columns(
    spark: SparkSession,
    data_dir: str,
    *,
    run_time: datetime = DEFAULT_RUN_TIME,
    output_dir: str | None = None,
) -> DataFrame:
    """Recompute stale ages and incorrect derived values, and return the repaired rows."""
    repaired_df = run_repair(_open_warehouse(spark, data_dir, output_dir), run_time)
    return repaired_df.select(
        "customer_key", *CUSTOMER.derived, "load_date", "repaired_columns"
    )


def gate_landing_batches(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Stage the batches that pass validation, and return the result for every batch."""
    warehouse = _open_warehouse(spark, data_dir, output_dir, with_dimension=False)
    return landing.stage_valid_batches(
        warehouse, read_delivered(spark, data_dir, CUSTOMER_LANDING)
    )


def load_landing_with_quarantine(
    spark: SparkSession,
    data_dir: str,
    *,
    run_time: datetime = DEFAULT_RUN_TIME,
    output_dir: str | None = None,
) -> DataFrame:
    """Load valid landing rows, quarantine invalid ones, and return each row's outcome."""
    warehouse = _open_warehouse(spark, data_dir, output_dir)
    landing_df = read_delivered(spark, data_dir, CUSTOMER_LANDING)
    return landing.load_with_quarantine(warehouse, landing_df, run_time)


def configure_connections(
    spark: SparkSession,
    data_dir: str,
    *,
    run_time: datetime = DEFAULT_RUN_TIME,
    output_dir: str | None = None,
    connection_name: str | None = None,
) -> DataFrame:
    """Configure the named connection, or all active ones, for extracts and return their details."""
    warehouse = _open_warehouse(
        spark, data_dir, output_dir, with_dimension=False, with_connections=True
    )
    return configure.configure_connections(
        warehouse.connections, warehouse.journal, run_time, name=connection_name
    )
