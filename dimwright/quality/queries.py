"""Data quality checks as ready-to-run queries over a folder of Parquet tables.

If ``warehouse`` is set, each job reads the tables that previous loads published to that folder.
"""

from __future__ import annotations

from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from dimwright.documents.export import write_sheet
from dimwright.documents.measured import health_check_sheet
from dimwright.model.control import CONNECTION_CONFIG, DEFAULT_RUN_TIME, EXECUTION_LOG
from dimwright.model.customer import (
    CUSTOMER,
    CUSTOMER_FEED,
    CUSTOMER_LANDING,
    DIM_CUSTOMER,
    SOURCE_CUSTOMER,
    STAGING_CUSTOMER,
)
from dimwright.plans.published import current_table, current_tables
from dimwright.quality import checks, customer_rules, health
from dimwright.quality.duplicates import find_duplicate_groups
from dimwright.sources.scratch import materialize, resolve_output_folder
from dimwright.sources.versions import VersionedFolder


def check_row_counts(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Reconcile source, staging and dimension counts, and check all staged customers loaded."""
    schemas = (SOURCE_CUSTOMER, STAGING_CUSTOMER, DIM_CUSTOMER)
    return checks.check_row_counts(
        *current_tables(spark, data_dir, warehouse, *schemas), CUSTOMER
    )


def check_duplicates(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Report duplicate business and surrogate keys at each stage of the load."""
    key_columns = [
        (DIM_CUSTOMER, "customer_key"),
        (DIM_CUSTOMER, "customer_id"),
        (STAGING_CUSTOMER, "customer_id"),
        (CUSTOMER_LANDING, "customer_id"),
        (CUSTOMER_FEED, "change_id"),
    ]
    read_table = partial(current_table, spark, data_dir, warehouse)
    return checks.check_duplicates(
        [
            checks.CheckedColumn(schema.name, read_table(schema), key)
            for schema, key in key_columns
        ]
    )


def check_nulls(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Report nulls in required columns and in derived columns whose rules never return null."""
    required = dict.fromkeys(STAGING_CUSTOMER.required, "required")
    expectations = [
        (CUSTOMER_LANDING, required),
        (STAGING_CUSTOMER, required),
        (DIM_CUSTOMER, checks.never_null_columns(CUSTOMER)),
    ]
    reports = (
        checks.check_nulls(
            schema.name, current_table(spark, data_dir, warehouse, schema), reasons
        )
        for schema, reasons in expectations
    )
    return reduce(DataFrame.union, reports)


def check_transformations(
    spark: SparkSession,
    data_dir: str,
    *,
    run_time: datetime = DEFAULT_RUN_TIME,
    warehouse: str | None = None,
) -> DataFrame:
    """Report stored derived values that do not match their rules, classified as stale or wrong."""
    dimension_df = current_table(spark, data_dir, warehouse, DIM_CUSTOMER)
    return checks.check_transformations(dimension_df, CUSTOMER, run_time)


def check_audit(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Report failed and unfinished steps per connection and procedure."""
    tables = current_tables(
        spark, data_dir, warehouse, EXECUTION_LOG, CONNECTION_CONFIG
    )
    return checks.check_audit(*tables)


def check_data_quality(
    spark: SparkSession,
    data_dir: str,
    *,
    run_time: datetime = DEFAULT_RUN_TIME,
    warehouse: str | None = None,
) -> DataFrame:
    """Check the source for disallowed values, future dates, negative amounts and invalid emails."""
    source_df = current_table(spark, data_dir, warehouse, SOURCE_CUSTOMER)
    rules = customer_rules.source_violation_conditions(run_time)
    return checks.check_data_quality(source_df, rules, "customer_id")


def health_report(
    spark: SparkSession,
    data_dir: str,
    *,
    run_time: datetime = DEFAULT_RUN_TIME,
    output_dir: str | None = None,
    warehouse: str | None = None,
) -> DataFrame:
    """Run the twelve health checks, publish the health-check sheet and return the results."""
    schemas = (SOURCE_CUSTOMER, STAGING_CUSTOMER, DIM_CUSTOMER, EXECUTION_LOG)
    tables = {
        schema.name: current_table(spark, data_dir, warehouse, schema)
        for schema in schemas
    }
    report_df = materialize(
        health.health_report(customer_rules.health_checks(run_time), tables)
    )
    with VersionedFolder(
        spark, resolve_output_folder(spark, output_dir, "health")
    ).replacing() as folder:
        write_sheet(health_check_sheet(report_df), folder, "health_checks")
    return report_df


def duplicate_customer_groups(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Return groups of accounts linked, directly or transitively, by a shared email or phone."""
    return find_duplicate_groups(
        current_table(spark, data_dir, warehouse, DIM_CUSTOMER)
    )
