"""Independent DuckDB SQL reference implementations of the log reports, used by the tests."""

_IS_RUN_START = "procedure_name = 'master' AND step_name = 'Pipeline Start'"

RUN_LOG = """
    SELECT log_id, procedure_name, step_name, status, rows_affected, error_message,
        min(event_time) FILTER (seq = 1) OVER (PARTITION BY log_id) AS start_time,
        IF(seq > 1, event_time, NULL) AS end_time
    FROM log_events QUALIFY row_number() OVER (PARTITION BY log_id ORDER BY seq DESC) = 1"""

STEP_DURATIONS = """
    SELECT log_id, procedure_name, step_name, status,
        strftime(start_time, '%Y-%m-%d %H:%M:%S') AS started,
        date_diff('second', date_trunc('second', start_time), date_trunc('second', end_time))
            AS elapsed_seconds,
        IF(elapsed_seconds > 0, rows_affected / elapsed_seconds, NULL) AS rows_per_second
    FROM execution_log"""

RUN_SUMMARIES = f"""
    SELECT run.log_id AS run_log_id, run.job_id, run.status, run.start_time,
        count(*) AS step_count, count(*) FILTER (step.status = 'Started') AS open_steps,
        count(*) FILTER (step.step_name = 'Step 1: Extract') = 0 AS extract_skipped,
        CAST(sum(step.rows_affected) FILTER (step.procedure_name = 'extract') AS BIGINT)
            AS rows_extracted,
        CAST(sum(step.rows_affected) FILTER (step.procedure_name = 'load') AS BIGINT)
            AS rows_loaded,
        arg_max(step.procedure_name, step.log_id) FILTER (step.status = 'Failed')
            AS failed_procedure
    FROM (FROM execution_log WHERE procedure_name <> 'configure') step
    ASOF JOIN (FROM execution_log WHERE {_IS_RUN_START}) run
        ON step.job_id = run.job_id AND step.log_id >= run.log_id
    GROUP BY 1, 2, 3, 4"""

FAILURE_STREAKS = f"""
    WITH runs AS (
        SELECT *, count(*) FILTER (status = 'Success') OVER job AS successes,
            lead(end_time) OVER job AS next_end
        FROM execution_log WHERE {_IS_RUN_START} WINDOW job AS (PARTITION BY job_id ORDER BY log_id)
    )
    SELECT job_id, min(log_id) AS first_log_id, first(start_time ORDER BY log_id) AS began_at,
        count(*) AS run_count, count(*) FILTER (status = 'Started') AS abandoned_runs,
        last(next_end ORDER BY log_id) AS recovered_at
    FROM runs WHERE status <> 'Success' GROUP BY job_id, successes"""

DAILY_LOAD_VOLUME = """
    WITH loads AS (
        SELECT *, CAST(regexp_extract_all(step_name, '[0-9]+') AS BIGINT[]) AS counts
        FROM execution_log
        WHERE procedure_name = 'load' AND status = 'Success'
            AND regexp_full_match(step_name, 'Inserts: [0-9]{1,10}, Updates: [0-9]{1,10}')
    )
    SELECT config_id, CAST(start_time AS DATE) AS load_day, count(*) AS loads,
        CAST(sum(counts[1]) AS BIGINT) AS inserts, CAST(sum(counts[2]) AS BIGINT) AS updates,
        count(*) FILTER (counts = [0, 0]) AS idle_loads
    FROM loads GROUP BY ALL"""

FAILURE_CAUSES = """
    SELECT regexp_replace(regexp_replace(regexp_replace(coalesce(error_message, ''),
            '^([A-Za-z0-9_]+ failed: )+', ''), '''[^'']*''', '?', 'g'), '[0-9]+', '#', 'g'
        ) AS cause,
        count(*) AS failed_steps, count(*) FILTER (procedure_name = 'master') AS failed_runs,
        count(DISTINCT job_id) AS jobs, min(start_time) AS first_seen, max(start_time) AS last_seen
    FROM execution_log WHERE status = 'Failed' GROUP BY ALL"""

CONNECTION_FRESHNESS = """
    SELECT config_id, connection_name, is_active, count(DISTINCT job_id) AS jobs,
        jobs - count(DISTINCT job_id) FILTER (loaded >= '2026-02-21') AS stale_jobs,
        max(loaded) AS last_success
    FROM connection_config LEFT JOIN (
        SELECT *, IF(procedure_name = 'load' AND status = 'Success', end_time, NULL) AS loaded
        FROM execution_log
    ) USING (config_id) GROUP BY 1, 2, 3"""

EXTRACT_VOLUME_ANOMALIES = """
    WITH extracts AS (
        SELECT *, count(*) OVER recent AS known,
            quantile_disc(rows_affected, 0.5) OVER recent AS usual_rows
        FROM execution_log
        WHERE procedure_name = 'extract' AND status = 'Success' AND rows_affected IS NOT NULL
        WINDOW recent AS (
            PARTITION BY job_id ORDER BY log_id ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING
        )
    )
    SELECT log_id, job_id, start_time, rows_affected, usual_rows,
        CASE WHEN rows_affected < usual_rows / 2 THEN 'drop'
            WHEN rows_affected > usual_rows * 2 THEN 'spike' END AS anomaly
    FROM extracts WHERE known = 5 AND anomaly IS NOT NULL"""
