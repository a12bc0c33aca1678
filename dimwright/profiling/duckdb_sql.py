"""Independent DuckDB reference SQL for testing the profiling queries.

Free-text description columns are omitted.
"""

from __future__ import annotations

from dimwright.operators.duckdb_sql import (
    COPIED,
    DIMENSION_COLUMNS,
    derived,
    normalise_text,
    customer_join_condition,
    union_all_sql,
)

_SOURCE_COLUMNS = [
    "customer_id",
    *COPIED,
    "preferred_contact_method",
    "last_modified_date",
]
_RULES = derived("s")
_INPUTS = {
    "full_name": ["first_name", "last_name"],
    "age": ["date_of_birth"],
    "income_category": ["annual_income"],
    "customer_segment": ["total_purchase_amount"],
    "is_active": ["account_status"],
    "customer_key": [],
    "load_date": [],
}


def _cast_to_text(name: str, expr: str) -> str:
    if name in ("load_date", "last_modified_date"):
        return f"strftime({expr}, '%Y-%m-%d %H:%M:%S.%f')"
    return f"CAST({expr} AS VARCHAR)"


DATASET_SIZES = union_all_sql(
    f"""SELECT '{table}' AS table_name, '{role}' AS dataset_type, count(*) AS row_count,
            (SELECT CAST(count(*) AS INT) FROM (DESCRIBE {table})) AS column_count,
            max({time_column}) AS latest_time
        FROM {table}"""
    for table, role, time_column in [
        ("source_customer", "Source", "last_modified_date"),
        ("staging_customer", "Staging", "last_modified_date"),
        ("dim_customer", "Target", "load_date"),
        ("execution_log", "Log", "start_time"),
        ("connection_config", "Config", "modified_date"),
    ]
)

COLUMN_STATS = union_all_sql(
    f"""SELECT '{table}' AS table_name, '{name}' AS column_name, {position} AS column_number,
            {name in ("customer_id", "customer_key", "is_active", "load_date")} AS is_required,
            count(*) - count({name}) AS null_count, count(DISTINCT {name}) AS distinct_count,
            distinct_count = count({name}) AS is_unique,
            {_cast_to_text(name, f"min({name})")} AS sample_value
        FROM {table}"""
    for table, columns in [
        ("source_customer", _SOURCE_COLUMNS),
        ("dim_customer", DIMENSION_COLUMNS),
    ]
    for position, name in enumerate(columns, start=1)
)

COMMON_VALUES = union_all_sql(f"""SELECT '{name}' AS column_name,
            CAST(row_number() OVER (ORDER BY copies DESC, shown) AS INT) AS value_rank,
            shown AS common_value, copies AS value_count,
            {_cast_to_text(name, "min(held) OVER ()")} AS min_value,
            {_cast_to_text(name, "max(held) OVER ()")} AS max_value,
            CAST(max(length(shown)) OVER () AS INT) AS max_length
        FROM (
            SELECT {name} AS held, {_cast_to_text(name, name)} AS shown, count(*) AS copies
            FROM dim_customer WHERE {name} IS NOT NULL GROUP BY ALL
        ) QUALIFY value_rank <= 10""" for name in DIMENSION_COLUMNS)

_EXPECTED = dict.fromkeys(_INPUTS, "NULL") | _RULES
MAPPING_MISMATCHES = union_all_sql(
    f"""SELECT '{name}' AS target_column, {position} AS mapping_number,
            CAST({_INPUTS.get(name, [name])} AS VARCHAR[]) AS source_columns,
            {name == "customer_id"} AS is_join_key, count(*) AS rows_compared,
            CASE WHEN len(source_columns) > 0 THEN count(*) FILTER (
                d.{name} IS DISTINCT FROM {_EXPECTED.get(name, f"s.{name}")}
            ) END AS disagreeing_rows
        FROM staging_customer s JOIN dim_customer d ON {customer_join_condition()}"""
    for position, name in enumerate(DIMENSION_COLUMNS, start=1)
)

_CASES = _RULES | {
    "full_name": """CASE WHEN first_name IS NULL AND last_name IS NULL THEN 'neither'
        WHEN first_name IS NULL THEN 'last_only' WHEN last_name IS NULL THEN 'first_only'
        ELSE 'both' END""",
    "age": """CASE WHEN date_of_birth IS NULL THEN 'null'
        WHEN date_of_birth > '2026-02-28' THEN 'future'
        WHEN strftime(date_of_birth, '%m-%d') = '02-29' THEN 'leap_day' ELSE 'ordinary' END""",
    "is_active": f"IF(account_status IS NULL, 'null', CAST({_RULES['is_active']} AS VARCHAR))",
}
RULE_CASES = union_all_sql(
    f"""SELECT '{name}' AS target_column, {_CASES[name]} AS rule_case,
            count(*) OVER (PARTITION BY rule_case) AS row_count, customer_id AS example_id,
            [{", ".join(_cast_to_text(column, column) for column in _INPUTS[name])}] AS example_inputs,
            {_cast_to_text(name, expr)} AS example_output
        FROM staging_customer s
        QUALIFY customer_id = min(customer_id) OVER (PARTITION BY rule_case)"""
    for name, expr in _RULES.items()
)

VALUE_PATTERNS_SQL = union_all_sql(
    f"""SELECT '{name}' AS column_name,
            regexp_replace(regexp_replace(regexp_replace(
                {name}, '[0-9]', '9', 'g'), '[A-Z]', 'A', 'g'), '[a-z]', 'a', 'g') AS value_pattern,
            count(*) AS row_count, CAST(count(*) / sum(count(*)) OVER () AS DOUBLE) AS row_share,
            min({name}) AS example_value
        FROM customer_landing WHERE {name} IS NOT NULL GROUP BY 2"""
    for name in [
        "customer_id",
        "phone",
        "postal_code",
        "date_of_birth",
        "annual_income",
    ]
)

FREQUENT_CUSTOMERS_SQL = f"""
    SELECT {normalise_text("customer_id")} AS loose_id, count(*) AS estimated_rows,
        CAST(sum(count(*)) OVER () AS BIGINT) AS total_rows
    FROM customer_feed GROUP BY 1 QUALIFY estimated_rows * 500 >= total_rows"""
