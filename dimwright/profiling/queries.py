"""Predefined profiling queries over a directory of Parquet tables.

If a ``warehouse`` directory is given, a job reads the tables that loads published there.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from dimwright.functions.text import normalize_text
from dimwright.model.control import CONNECTION_CONFIG, DEFAULT_RUN_TIME, EXECUTION_LOG
from dimwright.model.customer import (
    CUSTOMER,
    CUSTOMER_FEED,
    CUSTOMER_LANDING,
    DIM_CUSTOMER,
    SOURCE_CUSTOMER,
    STAGING_CUSTOMER,
)
from dimwright.operators.skew import find_heavy_hitters
from dimwright.plans.published import current_table, current_tables
from dimwright.profiling import columns, rules, sketches
from dimwright.sources.tables import read_delivered, read_table

_FORMATTED_COLUMNS = (
    "customer_id",
    "phone",
    "postal_code",
    "date_of_birth",
    "annual_income",
)


def customer_datasets(
    spark: SparkSession, data_dir: str, warehouse: str | None
) -> list[columns.Dataset]:
    """Return the five tables involved in the customer load."""
    table_specs = [
        (SOURCE_CUSTOMER, "Source", "last_modified_date"),
        (STAGING_CUSTOMER, "Staging", "last_modified_date"),
        (DIM_CUSTOMER, "Target", "load_date"),
        (EXECUTION_LOG, "Log", "start_time"),
        (CONNECTION_CONFIG, "Config", "modified_date"),
    ]
    return [
        columns.Dataset(
            schema, current_table(spark, data_dir, warehouse, schema), role, time_column
        )
        for schema, role, time_column in table_specs
    ]


def profile_datasets(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Return the role, size and latest timestamp of each table in the customer load."""
    return columns.profile_datasets(customer_datasets(spark, data_dir, warehouse))


def profile_columns(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Return position, role, nulls, uniqueness and a sample per source and dimension column."""
    source_df, dimension_df = current_tables(
        spark, data_dir, warehouse, SOURCE_CUSTOMER, DIM_CUSTOMER
    )
    return columns.profile_columns(source_df, SOURCE_CUSTOMER).union(
        columns.profile_columns(dimension_df, DIM_CUSTOMER, CUSTOMER)
    )


def profile_domains(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Return each dimension column's range, maximum length and ten most frequent values."""
    dimension_df = current_table(spark, data_dir, warehouse, DIM_CUSTOMER)
    return columns.profile_domains(dimension_df, DIM_CUSTOMER)


def profile_value_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the formats of IDs, phones, postal codes, dates and amounts in the landing table."""
    landing_df = read_table(spark, data_dir, CUSTOMER_LANDING)
    return columns.profile_value_patterns(landing_df, _FORMATTED_COLUMNS)


def profile_mapping(
    spark: SparkSession,
    data_dir: str,
    *,
    run_time: datetime = DEFAULT_RUN_TIME,
    warehouse: str | None = None,
) -> DataFrame:
    """Return each mapping rule with the number of dimension rows that do not match staging."""
    staging_df, dimension_df = current_tables(
        spark, data_dir, warehouse, STAGING_CUSTOMER, DIM_CUSTOMER
    )
    return rules.profile_mapping(staging_df, dimension_df, CUSTOMER, run_time)


def profile_transformations(
    spark: SparkSession,
    data_dir: str,
    *,
    run_time: datetime = DEFAULT_RUN_TIME,
    warehouse: str | None = None,
) -> DataFrame:
    """Return the staging row count and an example row for each case of each derivation."""
    staging_df = current_table(spark, data_dir, warehouse, STAGING_CUSTOMER)
    return rules.profile_transformations(staging_df, CUSTOMER, run_time)


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of every column in the change feed."""
    return sketches.approx_cardinality(read_table(spark, data_dir, CUSTOMER_FEED))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate income and purchase percentiles per country, for reviewing the band thresholds."""
    source_df = read_delivered(spark, data_dir, SOURCE_CUSTOMER)
    normalized_df = source_df.withColumn(
        "country", expr(normalize_text("coalesce(country, '')"))
    )
    amount_columns = ["annual_income", "total_purchase_amount"]
    return sketches.approx_amount_quantiles(normalized_df, "country", amount_columns)


def approx_frequent_customers(
    spark: SparkSession, data_dir: str, *, share: float = 0.002
) -> DataFrame:
    """Find heavy-hitter customers in the change feed that would cause join skew."""
    feed_df = read_table(spark, data_dir, CUSTOMER_FEED)
    return find_heavy_hitters(feed_df, CUSTOMER.match_key().alias("loose_id"), share)
