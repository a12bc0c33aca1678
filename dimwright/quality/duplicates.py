"""Entity resolution for accounts that have different IDs but likely belong to the same person."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, count, size

from dimwright.functions.sql import values_where
from dimwright.operators.graph import connected_components
from dimwright.operators.latest import get_latest_n_rows
from dimwright.operators.sizing import estimate_bytes
from dimwright.operators.skew import lookup_join

MIN_PHONE_DIGITS = 7
MAX_ACCOUNTS_PER_CONTACT = 20
"""An email or phone shared by more accounts than this is treated as a placeholder and ignored."""


def build_contact_edges(
    dimension_df: DataFrame, max_accounts: int = MAX_ACCOUNTS_PER_CONTACT
) -> DataFrame:
    """Build edges from each account to the lowest-keyed account that shares its email or phone."""
    validity_conditions = [
        ("email", "email LIKE '%@%'"),
        ("phone", f"length(phone) >= {MIN_PHONE_DIGITS}"),
    ]
    contacts_df = dimension_df.selectExpr(
        "customer_key",
        "lower(trim(email)) AS email",
        "regexp_replace(phone, '[^0-9]+', '') AS phone",
    ).selectExpr(
        "customer_key", f"explode({values_where(validity_conditions)}) AS contact"
    )
    # Limit the shuffle to max_accounts + 1 rows per contact, enough to detect a placeholder.
    return (
        get_latest_n_rows(contacts_df, ["contact"], ["customer_key"], max_accounts + 1)
        .groupBy("contact")
        .agg(collect_list("customer_key").alias("holders"))
        .filter(size("holders").between(2, max_accounts))
        .selectExpr("explode(holders) AS src", "array_min(holders) AS dst")
    )


def find_duplicate_groups(
    dimension_df: DataFrame, max_accounts: int = MAX_ACCOUNTS_PER_CONTACT
) -> DataFrame:
    """Return every account with the lowest key and the size of its group of linked accounts."""
    members_df = connected_components(build_contact_edges(dimension_df, max_accounts))
    sizes_df = members_df.groupBy("component").agg((count("*") + 1).alias("size"))
    groups_df = lookup_join(
        members_df,
        sizes_df,
        "component",
        spread_by=["node"],
        lookup_bytes=estimate_bytes(members_df),
    ).unionByName(sizes_df.withColumn("node", col("component")))
    accounts_df = dimension_df.selectExpr("customer_key AS node")
    return accounts_df.join(groups_df, "node", "left").selectExpr(
        "node AS customer_key",
        "coalesce(component, node) AS group_key",
        "coalesce(size, 1) AS group_size",
    )
