"""Predefined queries that run the operators on a directory of Parquet tables.

If ``warehouse`` is given, a query reads the tables that previous loads published there.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline_outer

from dimwright.model.control import DEFAULT_RUN_TIME
from dimwright.model.customer import (
    CUSTOMER,
    CUSTOMER_FEED,
    CUSTOMER_LANDING,
    DIM_CUSTOMER,
    SOURCE_CUSTOMER,
    STAGING_CUSTOMER,
)
from dimwright.model.schema import TableSchema
from dimwright.operators import changes, constraints, customers, merge
from dimwright.plans.published import current_table, current_tables
from dimwright.sources.scratch import resolve_output_folder
from dimwright.sources.tables import read_delivered, read_table
from dimwright.sources.versions import VersionedFolder

_ACCOUNT_STATE = TableSchema(
    "account_state",
    (
        *DIM_CUSTOMER.pick("customer_id", "full_name", "account_status", "is_active"),
        SOURCE_CUSTOMER["last_modified_date"],
        DIM_CUSTOMER["load_date"],
    ),
)


def _read_merge_inputs(
    spark: SparkSession, data_dir: str, warehouse: str | None
) -> list[DataFrame]:
    return current_tables(spark, data_dir, warehouse, DIM_CUSTOMER, SOURCE_CUSTOMER)


def _derive_column(
    spark: SparkSession, data_dir: str, name: str, as_of: datetime | None = None
) -> DataFrame:
    rule = CUSTOMER.derived[name]
    staged = read_table(spark, data_dir, STAGING_CUSTOMER)
    return staged.select("customer_id", *rule.inputs, rule.column(as_of).alias(name))


def map_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the 18 staging columns that are copied to the dimension."""
    return merge.map_columns(read_table(spark, data_dir, STAGING_CUSTOMER), CUSTOMER)


def derive_full_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each staged customer's first name, last name and derived full name."""
    return _derive_column(spark, data_dir, "full_name")


def derive_age(
    spark: SparkSession, data_dir: str, *, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return each staged customer's date of birth and age as of ``run_time``."""
    return _derive_column(spark, data_dir, "age", run_time)


def derive_income_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each staged customer's annual income and derived income category."""
    return _derive_column(spark, data_dir, "income_category")


def derive_customer_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each staged customer's total purchase amount and derived segment."""
    return _derive_column(spark, data_dir, "customer_segment")


def derive_is_active(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each staged customer's account status and derived active flag."""
    return _derive_column(spark, data_dir, "is_active")


def derive_customer_attributes(
    spark: SparkSession, data_dir: str, *, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Project staged customers to the dimension's 18 copied and five derived columns."""
    staged = read_table(spark, data_dir, STAGING_CUSTOMER)
    return merge.derive_attributes(staged, CUSTOMER, run_time)


def apply_defaults(
    spark: SparkSession, data_dir: str, *, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Project source customers to the account state schema, with defaults for missing columns."""
    source = read_delivered(spark, data_dir, SOURCE_CUSTOMER)
    return constraints.apply_defaults(source, _ACCOUNT_STATE, run_time)


def conform_schema(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Return valid landing rows cast to the staging schema; quarantine the rest with reasons."""
    landing = read_delivered(spark, data_dir, CUSTOMER_LANDING)
    valid_df, invalid_df = constraints.conform_schema(landing, STAGING_CUSTOMER)
    with VersionedFolder(
        spark, resolve_output_folder(spark, output_dir, "faulty")
    ).replacing() as path:
        invalid_df.write.parquet(path)
    return valid_df


def schema_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every landing value that violates the staging schema, so it can be fixed upstream."""
    landing = read_table(spark, data_dir, CUSTOMER_LANDING)
    invalid_df = constraints.conform_schema(landing, STAGING_CUSTOMER).faulty
    return invalid_df.select("landing_id", inline_outer("violations"))


def enforce_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate customer IDs within a batch that would violate the staging primary key."""
    landing = read_table(spark, data_dir, CUSTOMER_LANDING)
    return constraints.find_duplicate_keys(
        landing, "customer_id", "landing_id", within=["batch_id"]
    )


def enforce_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls in the landing table for each required staging column."""
    landing = read_table(spark, data_dir, CUSTOMER_LANDING)
    return constraints.count_nulls(landing, STAGING_CUSTOMER.required)


def lookup_by_segment(
    spark: SparkSession,
    data_dir: str,
    *,
    segment: str = "Gold",
    warehouse: str | None = None,
) -> DataFrame:
    """Return the customers in the given segment."""
    dimension = current_table(spark, data_dir, warehouse, DIM_CUSTOMER)
    return customers.lookup_by_segment(dimension, segment)


def lookup_by_active(
    spark: SparkSession,
    data_dir: str,
    *,
    active: bool = True,
    warehouse: str | None = None,
) -> DataFrame:
    """Return the customers whose active flag matches ``active``."""
    dimension = current_table(spark, data_dir, warehouse, DIM_CUSTOMER)
    return customers.lookup_by_active(dimension, active)


def lookup_by_income(
    spark: SparkSession,
    data_dir: str,
    *,
    category: str = "High",
    warehouse: str | None = None,
) -> DataFrame:
    """Return the customers in the given income category."""
    dimension = current_table(spark, data_dir, warehouse, DIM_CUSTOMER)
    return customers.lookup_by_income(dimension, category)


def merge_classify(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Return the merge action that a load would apply to each customer."""
    return merge.classify_changes(
        *_read_merge_inputs(spark, data_dir, warehouse), CUSTOMER
    )


def merge_actions(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Return the customers that a load would insert or update."""
    return merge.merge_actions(
        *_read_merge_inputs(spark, data_dir, warehouse), CUSTOMER
    )


def merge_update_changed(
    spark: SparkSession,
    data_dir: str,
    *,
    run_time: datetime = DEFAULT_RUN_TIME,
    warehouse: str | None = None,
) -> DataFrame:
    """Return the rows that a load would update, with their post-merge values."""
    return merge.updated_rows(
        *_read_merge_inputs(spark, data_dir, warehouse), CUSTOMER, run_time
    )


def merge_insert_new(
    spark: SparkSession,
    data_dir: str,
    *,
    run_time: datetime = DEFAULT_RUN_TIME,
    warehouse: str | None = None,
) -> DataFrame:
    """Return the rows that a load would insert."""
    return merge.inserted_rows(
        *_read_merge_inputs(spark, data_dir, warehouse), CUSTOMER, run_time
    )


def merge_keep_rest(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Return the rows that a load would leave unmodified."""
    return merge.unmodified_rows(
        *_read_merge_inputs(spark, data_dir, warehouse), CUSTOMER
    )


def scd1_merge(
    spark: SparkSession,
    data_dir: str,
    *,
    run_time: datetime = DEFAULT_RUN_TIME,
    warehouse: str | None = None,
) -> DataFrame:
    """Preview the dimension after an SCD Type 1 merge, with each row's merge action."""
    return merge.scd1_merge(
        *_read_merge_inputs(spark, data_dir, warehouse), CUSTOMER, run_time
    )


def assign_surrogate_keys(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Return each source customer's existing surrogate key, or the one a load would assign."""
    return merge.assign_surrogate_keys(
        *_read_merge_inputs(spark, data_dir, warehouse), CUSTOMER
    )


def detect_changes(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Diff the source and dimension by column, flagging the changes that a load would write."""
    return changes.column_changes(
        *_read_merge_inputs(spark, data_dir, warehouse), CUSTOMER
    )


def merge_counts(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Count the rows that a load would insert and update under each comparison mode."""
    return changes.counts_by_comparison(
        *_read_merge_inputs(spark, data_dir, warehouse), CUSTOMER
    )


def unstamped_changes(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Find changes that an incremental load would miss due to a stale source modified timestamp."""
    return changes.find_unstamped_changes(
        *_read_merge_inputs(spark, data_dir, warehouse), CUSTOMER
    )


def snapshot_diff(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Return the source changes since the staged extract, including deletions."""
    previous, current = current_tables(
        spark, data_dir, warehouse, STAGING_CUSTOMER, SOURCE_CUSTOMER
    )
    return changes.snapshot_diff(previous, current, CUSTOMER)


def segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate customers by the segment and income category that an initial load would assign."""
    return customers.segment_summary(read_delivered(spark, data_dir, SOURCE_CUSTOMER))


def segment_migration(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Count the customer segment transitions that a load would produce."""
    return customers.segment_migration(*_read_merge_inputs(spark, data_dir, warehouse))


def attach_surrogate_keys(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Enrich each change feed message with its customer's surrogate key and segment."""
    feed, dimension = current_tables(
        spark, data_dir, warehouse, CUSTOMER_FEED, DIM_CUSTOMER
    )
    messages = feed.select("change_id", "customer_id")
    return customers.attach_surrogate_keys(messages, dimension, drop_repeats=True)
