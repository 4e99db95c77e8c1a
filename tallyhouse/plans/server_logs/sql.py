"""DuckDB SQL queries for the server reports."""

from tallyhouse.functions.sql import parse_timestamp_sql

ERROR_TIME_BY_SERVER = """
SELECT server, sum(response_time_ms)::BIGINT AS total_response_time_ms
FROM server_logs WHERE log_level = 'ERROR' GROUP BY 1
"""

SERVER_DAILY_ERROR_TREND = f"""
WITH days AS (
    SELECT server, ({parse_timestamp_sql("log_ts")})::DATE AS log_date, count(*) AS log_count,
        count(*) FILTER (log_level = 'ERROR') AS error_count,
        count(*) FILTER (log_level = 'ERROR') / count(*) AS error_rate,
        coalesce(sum(response_time_ms) FILTER (log_level = 'ERROR'), 0)::BIGINT AS error_time_ms
    FROM server_logs GROUP BY 1, 2
)
SELECT *,
    error_time_ms - lag(error_time_ms) OVER (PARTITION BY server ORDER BY log_date) AS change_ms,
    rank() OVER (PARTITION BY log_date ORDER BY error_time_ms DESC) AS day_rank
FROM days WHERE log_date IS NOT NULL
"""

SORTED_RESPONSE_TIMES = """
SELECT server, log_level IS NOT DISTINCT FROM 'ERROR' AS is_error,
    list(response_time_ms ORDER BY response_time_ms) AS times
FROM server_logs WHERE response_time_ms IS NOT NULL GROUP BY 1, 2
"""
