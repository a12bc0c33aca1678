"""Independent DuckDB reference SQL for testing the data quality queries."""

from __future__ import annotations

from dimwright.operators.duckdb_sql import (
    derived,
    normalise_text,
    customer_join_condition,
    union_all_sql,
)


def _count_unmatched_sql(left_table: str, right_table: str) -> str:
    return f"(SELECT count(*) FROM {left_table} s ANTI JOIN {right_table} d ON {customer_join_condition()})"


ROW_COUNTS_SQL = f"""
    SELECT *, source_rows = staging_rows AND staged_not_loaded = 0 AS passed FROM (
        SELECT (SELECT count(*) FROM source_customer) AS source_rows,
            (SELECT count(*) FROM staging_customer) AS staging_rows,
            (SELECT count(*) FROM dim_customer) AS dimension_rows,
            {_count_unmatched_sql("source_customer", "staging_customer")} AS source_not_staged,
            {_count_unmatched_sql("staging_customer", "dim_customer")} AS staged_not_loaded,
            {_count_unmatched_sql("dim_customer", "staging_customer")} AS dimension_only
    )"""

DUPLICATE_KEYS_SQL = union_all_sql(
    f"""SELECT '{table}' AS table_name, '{name}' AS column_name, count(*) AS distinct_values,
            count(*) FILTER (copies > 1) AS repeated_values,
            CAST(coalesce(sum(copies - 1), 0) AS BIGINT) AS surplus_rows,
            repeated_values = 0 AS passed
        FROM (
            SELECT count(*) AS copies FROM {table} WHERE {name} IS NOT NULL
            GROUP BY {normalise_text(f"CAST({name} AS VARCHAR)")}
        )"""
    for table, name in [
        ("dim_customer", "customer_key"),
        ("dim_customer", "customer_id"),
        ("staging_customer", "customer_id"),
        ("customer_landing", "customer_id"),
        ("customer_feed", "change_id"),
    ]
)

NULL_COUNTS_SQL = union_all_sql(
    f"""SELECT '{table}' AS table_name, '{name}' AS column_name, '{reason}' AS reason,
            count(*) AS row_count, count(*) FILTER ({name} IS NULL) AS null_count,
            null_count = 0 AS passed
        FROM {table}"""
    for table, reason, columns in [
        ("customer_landing", "required", ["customer_id"]),
        ("staging_customer", "required", ["customer_id"]),
        (
            "dim_customer",
            "required",
            ["customer_id", "customer_key", "is_active", "load_date"],
        ),
        (
            "dim_customer",
            "derived",
            ["full_name", "income_category", "customer_segment"],
        ),
    ]
    for name in columns
)

DERIVED_MISMATCHES_SQL = union_all_sql(
    f"""SELECT '{name}' AS column_name, count(*) AS rows_checked,
            count(*) FILTER ({name} IS DISTINCT FROM {expr}) AS mismatches,
            count(*) FILTER ({name} IS DISTINCT FROM {derived("d", "load_date")[name]})
                AS mismatches_at_load,
            min(customer_key) FILTER ({name} IS DISTINCT FROM {expr}) AS example_key,
            mismatches = 0 AS passed
        FROM dim_customer d""" for name, expr in derived("d").items()
)

STEP_AUDIT_SQL = """
    SELECT config_id, procedure_name, connection_name, count(*) AS step_count,
        count(*) FILTER (status = 'Failed') AS failed_steps,
        count(*) FILTER (status = 'Started') AS open_steps,
        max(start_time) FILTER (status = 'Failed') AS last_failure,
        failed_steps = 0 AND open_steps = 0 AS passed
    FROM execution_log LEFT JOIN connection_config USING (config_id) GROUP BY 1, 2, 3"""

_VIOLATION_CONDITIONS = {
    "account_status": f"{normalise_text('account_status')} NOT IN"
    " ('active', 'inactive', 'closed', 'suspended')",
    "preferred_contact_method": f"{normalise_text('preferred_contact_method')} NOT IN"
    " ('email', 'phone', 'mail', 'sms')",
    "date_of_birth": "date_of_birth > '2026-02-28'",
    "account_open_date": "account_open_date > '2026-02-28'",
    "annual_income": "annual_income < 0",
    "total_purchase_amount": "total_purchase_amount < 0",
    "email": r"regexp_matches(email, '[ \t\r\n]') OR email LIKE '%@%@%'"
    " OR email NOT LIKE '_%@_%._%'",
}
SOURCE_VIOLATIONS_SQL = union_all_sql(
    f"""SELECT '{name}' AS column_name, count({name}) AS rows_checked,
            count(*) FILTER ({is_violation}) AS violations,
            min(customer_id) FILTER ({is_violation}) AS example_id, violations = 0 AS passed
        FROM source_customer""" for name, is_violation in _VIOLATION_CONDITIONS.items()
)


def _count_where_sql(table: str, condition: str) -> str:
    return f"(SELECT count(*) FROM {table} d WHERE {condition})"


def _count_duplicate_keys_sql(name: str) -> str:
    return f"""(SELECT repeated_values FROM ({DUPLICATE_KEYS_SQL})
        WHERE table_name = 'dim_customer' AND column_name = '{name}')"""


_MISMATCH_CONDITIONS = {
    name: f"{name} IS DISTINCT FROM {expr}" for name, expr in derived("d").items()
}
_OBSERVED_COUNT_EXPRS = [
    f"abs({_count_where_sql('source_customer', 'true')} - {_count_where_sql('staging_customer', 'true')})",
    _count_unmatched_sql("staging_customer", "dim_customer"),
    _count_duplicate_keys_sql("customer_id"),
    _count_duplicate_keys_sql("customer_key"),
    _count_where_sql(
        "dim_customer", "customer_key || customer_id || is_active || load_date IS NULL"
    ),
    _count_where_sql(
        "dim_customer", "full_name || income_category || customer_segment IS NULL"
    ),
    _count_where_sql("dim_customer", _MISMATCH_CONDITIONS["age"]),
    _count_where_sql(
        "dim_customer",
        " OR ".join(
            condition
            for name, condition in _MISMATCH_CONDITIONS.items()
            if name != "age"
        ),
    ),
    _count_where_sql("execution_log", "status = 'Failed'"),
    _count_where_sql("execution_log", "status = 'Started'"),
    _count_where_sql("dim_customer", "date_of_birth > '2026-02-28'"),
    _count_where_sql("dim_customer", "least(annual_income, total_purchase_amount) < 0"),
]
HEALTH_OBSERVATIONS_SQL = union_all_sql(
    f"SELECT *, observed = 0 AS passed FROM (SELECT {check_number} AS check_number, {count_expr} AS observed)"
    for check_number, count_expr in enumerate(_OBSERVED_COUNT_EXPRS, start=1)
)
