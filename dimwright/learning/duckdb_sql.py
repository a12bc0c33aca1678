"""Independent DuckDB reference query for testing the only model with a closed-form solution."""

EXTRACT_DURATION_LINES = """
    SELECT config_id, count(*) AS extracts, regr_intercept(seconds, rows_affected) AS base_seconds,
        regr_slope(seconds, rows_affected) AS seconds_per_row,
        base_seconds + seconds_per_row * 1000000 AS seconds_for_million
    FROM (SELECT *, (epoch_us(end_time) - epoch_us(start_time)) / 1e6 AS seconds FROM execution_log)
    WHERE procedure_name = 'extract' AND status = 'Success'
        AND rows_affected IS NOT NULL AND end_time IS NOT NULL
    GROUP BY config_id HAVING count(DISTINCT rows_affected) > 1"""
