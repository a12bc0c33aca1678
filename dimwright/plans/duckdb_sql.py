"""Independent DuckDB SQL reference implementations of the load queries, used by the tests."""

from __future__ import annotations

from dimwright.operators.duckdb_sql import (
    CHANGED_EXACTLY,
    CONFORMED_LANDING,
    MERGE_COUNTS,
    DUPLICATE_LANDING_IDS,
    RUN_TIME,
    SCHEMA_VIOLATIONS,
    merge_action_expr,
    derived,
    normalise_text,
    build_merge_query,
    matching_names_expr,
    customer_join_condition,
)


def _build_dimension_query(**merge_options: str) -> str:
    return f"SELECT * EXCLUDE merge_action FROM ({build_merge_query(**merge_options)})"


LOADED_DIMENSION = _build_dimension_query()
INITIAL_DIMENSION = _build_dimension_query(target="(FROM dim_customer LIMIT 0)")
DIMENSION_FROM_STAGING = _build_dimension_query(source="staging_customer")
STRICTLY_MERGED_DIMENSION = _build_dimension_query(changed=CHANGED_EXACTLY)
CHANGED_ROWS = (
    f"SELECT * FROM ({build_merge_query()}) WHERE merge_action IN ('INSERT', 'UPDATE')"
)

FULL_EXTRACT = "SELECT * FROM source_customer"
PUBLISHED_DIMENSION = "SELECT * FROM dim_customer"

INCREMENTAL_ACTIONS = f"""
    SELECT s.customer_id, last_modified_date, {merge_action_expr()} AS merge_action, customer_key AS stored_key
    FROM source_customer s LEFT JOIN dim_customer d ON {customer_join_condition()}
    WHERE coalesce(last_modified_date > (SELECT max(load_date) FROM dim_customer), true)"""

_MISMATCH_CONDITIONS = {
    name: f"d.{name} IS DISTINCT FROM {expr}" for name, expr in derived("d").items()
}
REPAIRED_ROWS = f"""
    SELECT customer_key, {", ".join(f"{expr} AS {name}" for name, expr in derived("d").items())},
        {RUN_TIME} AS load_date, {matching_names_expr(_MISMATCH_CONDITIONS)} AS repaired_columns
    FROM dim_customer d WHERE len(repaired_columns) > 0"""

BATCH_VALIDATION_RESULTS = f"""
    WITH batches AS (
        SELECT batch_id, count(*) AS row_count,
            count(*) FILTER (landing_id IN (SELECT landing_id FROM ({SCHEMA_VIOLATIONS})))
                AS faulty_rows
        FROM customer_landing GROUP BY ALL
    ), repeats AS (SELECT batch_id, count(*) AS ids FROM ({DUPLICATE_LANDING_IDS}) GROUP BY ALL)
    SELECT batch_id, row_count, faulty_rows, coalesce(ids, 0) AS repeated_ids,
        IF(faulty_rows = 0 AND ids IS NULL, 'Success', 'Failed') AS status,
        IF(status = 'Success', row_count, 0) AS rows_staged
    FROM batches LEFT JOIN repeats USING (batch_id)"""

LANDING_OUTCOMES = f"""
    WITH sound AS (
        SELECT landing_id, customer_key,
            IF(landing_id < max(landing_id) OVER (PARTITION BY {normalise_text("s.customer_id")}),
                'SUPERSEDED', {merge_action_expr()}) AS outcome
        FROM ({CONFORMED_LANDING}) s LEFT JOIN dim_customer d ON {customer_join_condition()}
    )
    SELECT landing_id, batch_id, customer_id, coalesce(outcome, 'QUARANTINED') AS outcome,
        customer_key AS stored_key
    FROM customer_landing LEFT JOIN sound USING (landing_id)"""

CONFIGURED_CONNECTIONS = f"""
    SELECT config_id, connection_name, alias AS linked_server_name,
        '[' || alias || '].[' || database_name || '].[' || schema_name || '].[Source_Customer]'
            AS remote_table,
        {normalise_text("auth_type")} = 'sql' AS uses_own_login,
        IF(uses_own_login, remote_login_user, NULL) AS login_user,
        IF(c.linked_server_name IS NULL, {RUN_TIME}, modified_date) AS modified_date
    FROM (
        SELECT *, coalesce(linked_server_name, 'LS_' || replace(connection_name, ' ', '_')) AS alias
        FROM connection_config WHERE is_active
    ) c"""

_DEFAULT_COUNTS = f"SELECT * FROM ({MERGE_COUNTS}) WHERE comparison = 'default'"

RESTART_ATTEMPTS = f"""
    SELECT CAST(attempt AS INT) AS attempt, attempt > 1 AS succeeded,
        (SELECT count(*) FROM source_customer) AS staging_rows,
        (SELECT count(*) FROM dim_customer) + IF(attempt > 1, c.inserts, 0) AS dimension_rows,
        (SELECT count(*) FROM dim_customer) + IF(attempt > 1, c.inserts, 0) AS distinct_keys,
        IF(attempt = 2, c.inserts, 0) AS inserts, IF(attempt = 2, c.updates, 0) AS updates
    FROM (SELECT *, unnest([1, 2, 3]) AS attempt FROM ({_DEFAULT_COUNTS})) c"""
