"""DuckDB batch queries that compute the expected results of the streaming jobs for tests."""

from __future__ import annotations

from dimwright.operators.duckdb_sql import (
    normalise_text,
    build_merge_query,
    segment_expr,
)

_VERSION_ORDER = "last_modified_date NULLS FIRST, change_id"

STAGED_FEED_SQL = """
    SELECT DISTINCT *, coalesce(sent_at - last_modified_date > INTERVAL 1 HOUR, false) AS is_late
    FROM customer_feed"""

_LATEST_VERSIONS_SQL = f"""(
    FROM customer_feed QUALIFY row_number() OVER (PARTITION BY {normalise_text("customer_id")}
        ORDER BY last_modified_date DESC NULLS LAST, change_id DESC) = 1
)"""
# A new customer's surrogate key and raw ID depend on batch boundaries, so both are excluded.
UPSERTED_ATTRIBUTES_SQL = f"""
    SELECT {normalise_text("customer_id")} AS loose_id, * EXCLUDE (merge_action, customer_key, customer_id)
    FROM ({build_merge_query(source=_LATEST_VERSIONS_SQL, changed="true")})"""

HOURLY_QUALITY_SQL = f"""
    SELECT date_trunc('hour', last_modified_date) AS hour_start, count(*) AS change_count,
        count(*) FILTER (is_late) AS late_changes,
        count(*) FILTER (
            {normalise_text("account_status")} NOT IN ('active', 'inactive', 'closed', 'suspended')
        ) AS bad_status,
        count(*) FILTER (least(annual_income, total_purchase_amount) < 0) AS negative_amounts,
        count(*) FILTER (email IS NULL OR trim(email, ' ') = '') AS missing_emails
    FROM ({STAGED_FEED_SQL}) WHERE last_modified_date IS NOT NULL GROUP BY ALL"""

SEGMENT_CHANGES_SQL = f"""
    SELECT {normalise_text("customer_id")} AS loose_id,
        first(segment ORDER BY {_VERSION_ORDER}) AS first_segment,
        last(segment ORDER BY {_VERSION_ORDER}) AS latest_segment,
        last(change_id ORDER BY {_VERSION_ORDER}) AS latest_change_id,
        max(total_purchase_amount) AS peak_amount
    FROM (SELECT *, {segment_expr("total_purchase_amount")} AS segment FROM customer_feed)
    GROUP BY 1 HAVING first_segment <> latest_segment"""

OVERDUE_STEPS_SQL = """
    SELECT DISTINCT log_id, job_id, procedure_name, event_time AS start_time, closed_at,
        IF(closed_at IS NULL, 'never_closed', 'slow') AS alert
    FROM log_events LEFT JOIN (
        SELECT log_id, min(event_time) AS closed_at FROM log_events WHERE seq > 1 GROUP BY 1
    ) USING (log_id)
    WHERE seq = 1 AND status = 'Started' AND event_time + INTERVAL 10 MINUTE
        < coalesce(closed_at, (SELECT max(event_time) FROM log_events))"""
