"""Lookups and analytical queries on the customer dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    lit,
    when,
)

from dimwright.model.customer import CUSTOMER
from dimwright.operators import merge
from dimwright.operators.merge import ACTION, INSERT, MATCH_KEY, UPDATE
from dimwright.operators.skew import lookup_join

# The three lookups filter on the untransformed column so the predicate is pushed down to the
# Parquet reader. Published files are sorted by these columns, so most of the data is skipped.


def lookup_by_segment(dim_df: DataFrame, segment: str) -> DataFrame:
    """Return the id, name and active flag of customers in the given segment."""
    filtered_df = dim_df.filter(col("customer_segment") == segment)
    return filtered_df.select("customer_id", "full_name", "is_active")


def lookup_by_active(dim_df: DataFrame, is_active: bool) -> DataFrame:
    """Return the id, name and segment of customers with the given active status."""
    filtered_df = dim_df.filter(col("is_active") == is_active)
    return filtered_df.select("customer_id", "full_name", "customer_segment")


def lookup_by_income(dim_df: DataFrame, category: str) -> DataFrame:
    """Return the id and income of customers in the given income category."""
    filtered_df = dim_df.filter(col("income_category") == category)
    return filtered_df.select("customer_id", "annual_income")


def _with_segment_columns(source_df: DataFrame) -> DataFrame:
    columns = ("customer_segment", "income_category", "is_active")
    return source_df.withColumns(
        {name: CUSTOMER.derived[name].column() for name in columns}
    )


def segment_summary(source_df: DataFrame) -> DataFrame:
    """Aggregate source customers, active customers and purchases by segment and income category."""
    return (
        _with_segment_columns(source_df)
        .groupBy("customer_segment", "income_category")
        .agg(
            count("*").alias("customers"),
            count_if("is_active").alias("active_customers"),
            F.sum("total_purchase_amount")
            .cast("decimal(38,2)")
            .alias("purchase_total"),
        )
    )


def segment_migration(dim_df: DataFrame, source_df: DataFrame) -> DataFrame:
    """Count the segment transitions, activations and deactivations that a load would cause.

    New customers have the old segment '(new)', and a null segment is shown as '(none)'. Rows that
    the load does not write keep their stored segment, even if it is incorrect.
    """
    is_written = expr(merge.IS_WRITTEN)
    is_updated = col(ACTION) == UPDATE
    stored_segment = coalesce("stored.customer_segment", lit("(none)"))
    incoming_segment = col("incoming.customer_segment")
    was_active = col("stored.is_active")
    is_active = col("incoming.is_active")
    return (
        merge.join_on_business_key(
            dim_df, _with_segment_columns(source_df), CUSTOMER, "full"
        )
        .withColumn(ACTION, expr(merge.merge_action(CUSTOMER)))
        .groupBy(
            when(col(ACTION) == INSERT, "(new)")
            .otherwise(stored_segment)
            .alias("old_segment"),
            when(is_written, incoming_segment)
            .otherwise(stored_segment)
            .alias("new_segment"),
        )
        .agg(
            count("*").alias("customers"),
            count_if(is_updated & ~was_active & is_active).alias("activated"),
            count_if(is_updated & was_active & ~is_active).alias("deactivated"),
        )
    )


def attach_surrogate_keys(
    fact_df: DataFrame, dim_df: DataFrame, drop_repeats: bool = False
) -> DataFrame:
    """Add customer_key, customer_segment and is_known to fact rows by joining on customer_id.

    Rows for customers not yet in the dimension are kept. The join handles skew, since a single
    customer may account for most of the fact rows.
    """
    dim_columns = ("customer_key", "customer_segment")
    input_df = fact_df.distinct() if drop_repeats else fact_df
    joined_df = lookup_join(
        input_df.withColumn(MATCH_KEY, CUSTOMER.match_key()),
        merge.with_match_key(dim_df, CUSTOMER).select(MATCH_KEY, *dim_columns),
        MATCH_KEY,
        spread_by=fact_df.columns,
        keys_from=fact_df.select(CUSTOMER.match_key().alias(MATCH_KEY)),
    )
    return joined_df.select(
        *fact_df.columns, *dim_columns, isnotnull("customer_key").alias("is_known")
    )
