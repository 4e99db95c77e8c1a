"""DuckDB reference queries for each stream's expected output after all input is processed."""

from tallyhouse.functions.sql import parse_timestamp_sql
from tallyhouse.plans.medallion.sql import LAYERS

OUTCOMES_BY_ARRIVAL_DATE = f"""{LAYERS}
SELECT arrived_at::DATE AS arrival_date, coalesce(reason, 'accepted') AS outcome,
    count(*) AS row_count, count(*) AS distinct_arrivals
FROM screened GROUP BY 1, 2
"""

VALID_DELIVERIES = f"""{LAYERS}
SELECT event_id, user_id, event_type, product, amount::DOUBLE AS amount, event_ts, arrival_id
FROM valid
"""

LATE_EVENT_RECONCILIATION = f"""{LAYERS}, batches AS (
    SELECT load_month, count(*) AS input_rows, count(reason) AS quarantined_rows,
        (SELECT max(event_ts) FROM valid v WHERE v.load_month < s.load_month) - INTERVAL 1 HOUR
            AS cutoff_ts
    FROM screened s GROUP BY 1
), in_time AS (
    SELECT load_month, row_number() OVER (PARTITION BY event_id ORDER BY load_month) AS turn
    FROM valid JOIN batches USING (load_month) WHERE cutoff_ts IS NULL OR event_ts >= cutoff_ts
)
SELECT load_month AS batch_month, cutoff_ts, input_rows, quarantined_rows,
    input_rows - quarantined_rows - count(turn) AS late_rows,
    count(*) FILTER (turn > 1) AS duplicate_rows, count(*) FILTER (turn = 1) AS accepted_rows
FROM batches LEFT JOIN in_time USING (load_month) GROUP BY 1, 2, 3, 4
"""

DAILY_TOTALS = f"""{LAYERS}
SELECT event_ts::DATE AS event_date, event_type, count(*) AS event_count,
    sum(amount)::DOUBLE AS total_amount
FROM silver GROUP BY 1, 2
"""

SLIDING_CATEGORY_REVENUE = f"""{LAYERS}
SELECT window_start, window_start + INTERVAL 24 HOURS AS window_end, category,
    count(*) AS purchase_count, sum(amount)::DOUBLE AS revenue
FROM (
    SELECT category, amount,
        time_bucket(INTERVAL 12 HOURS, event_ts) - to_hours(unnest([0, 12])) AS window_start
    FROM purchases JOIN product_catalogue USING (product)
) GROUP BY 1, 2, 3
"""

USER_SESSIONS = f"""{LAYERS}, marked AS (
    SELECT *, event_ts > lag(event_ts) OVER (PARTITION BY user_id ORDER BY event_ts)
        + INTERVAL 10 MINUTES AS opens
    FROM silver WHERE user_id IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY event_ts) AS visit
    FROM marked
)
SELECT user_id, min(event_ts) AS session_start, max(event_ts) AS last_event_ts,
    count(*) AS event_count,
    coalesce(sum(amount) FILTER (event_type = 'purchase'), 0)::DOUBLE AS purchase_amount
FROM numbered GROUP BY user_id, visit
"""

HOURLY_SERVER_ERRORS = f"""
SELECT server, date_trunc('hour', {parse_timestamp_sql("log_ts")})::TIMESTAMP AS hour_start,
    count(*) AS error_count, sum(response_time_ms)::BIGINT AS total_response_time_ms,
    max(response_time_ms) AS max_response_time_ms
FROM server_logs WHERE log_level = 'ERROR' AND hour_start IS NOT NULL GROUP BY 1, 2
"""

REFUNDS_WITH_PURCHASES = f"""{LAYERS}
SELECT r.arrival_id, r.user_id, r.product, r.event_ts, r.amount::DOUBLE AS amount,
    p.arrival_id AS purchase_arrival_id, p.amount::DOUBLE AS purchase_amount,
    date_diff('second', p.event_ts, r.event_ts) AS seconds_since_purchase
FROM refunds r LEFT JOIN purchases p ON p.user_id = r.user_id AND p.product = r.product
    AND p.event_ts BETWEEN r.event_ts - INTERVAL 30 DAY AND r.event_ts
QUALIFY row_number() OVER (
    PARTITION BY r.arrival_id ORDER BY p.event_ts DESC, p.arrival_id DESC
) = 1
"""
