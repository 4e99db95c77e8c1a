"""DuckDB SQL for the expected table contents after the final load, computed in a single batch."""

from tallyhouse.functions.sql import parse_amount_sql, parse_timestamp_sql
from tallyhouse.plans.medallion.sql import LAYERS

BRONZE_BY_FILE = """
SELECT strftime(arrived_at, '%Y-%m') AS load_month, source_file, count(*) AS row_count,
    count(*) AS distinct_arrivals, min(arrival_id) AS min_arrival_id,
    max(arrival_id) AS max_arrival_id
FROM raw_events GROUP BY 1, 2
"""

BRONZE_BY_MONTH = """
SELECT strftime(arrived_at, '%Y-%m') AS arrival_month, count(*) AS row_count,
    count(*) AS distinct_arrivals, count(DISTINCT arrived_at::DATE) AS arrival_days
FROM raw_events GROUP BY 1
"""

SILVER_INCREMENTAL_MERGE = f"""{LAYERS}
SELECT event_id, user_id, event_type, product, amount::DOUBLE AS amount, event_ts, arrival_id,
    load_month
FROM silver
"""

SILVER_CORRECTION_UPSERT = f"""{LAYERS}
SELECT event_id, user_id, event_type, product, amount::DOUBLE AS amount, event_ts, arrival_id,
    min(load_month) OVER w AS first_load, load_month AS last_load, count(*) OVER w AS delivery_count
FROM valid WINDOW w AS (PARTITION BY event_id) QUALIFY copy_no = delivery_count
"""

QUARANTINE_REPLAY = f"""{LAYERS}, mended AS (
    SELECT arrival_id, arrived_at, event_id,
        CASE WHEN amount LIKE '$%' THEN amount[2:] ELSE amount END AS amount_text,
        CASE WHEN event_ts LIKE '____-__-__T__:__:__Z' THEN event_ts[:10] || ' ' || event_ts[12:19]
            ELSE event_ts END AS time_text
    FROM screened WHERE reason IS NOT NULL
), sound AS (
    SELECT *, {parse_amount_sql("amount_text")} AS cents, {parse_timestamp_sql("time_text")} AS ts,
        row_number() OVER (PARTITION BY event_id ORDER BY arrived_at, arrival_id) AS turn
    FROM mended WHERE cents > 0 AND ts IS NOT NULL
)
SELECT arrival_id, m.event_id,
    CASE WHEN turn IS NULL THEN 'still_bad'
        WHEN turn > 1 OR EXISTS (FROM silver s WHERE s.event_id IS NOT DISTINCT FROM m.event_id)
        THEN 'duplicate' ELSE 'recovered' END AS outcome,
    cents::DOUBLE AS amount, ts AS event_ts
FROM mended m LEFT JOIN sound USING (arrival_id)
"""

GOLD_PRODUCT_UPSERT = f"""{LAYERS}
SELECT * REPLACE (total_revenue::DOUBLE AS total_revenue) FROM gold_products
"""

GOLD_DAILY_RESTATEMENT = f"""{LAYERS}, days AS (
    SELECT event_ts::DATE AS event_date, count(*) AS event_count,
        coalesce(sum(amount) FILTER (event_type = 'purchase'), 0)::DOUBLE AS total_purchases,
        coalesce(sum(amount) FILTER (event_type = 'refund'), 0)::DOUBLE AS total_refunds,
        count(*) FILTER (load_month = (SELECT max(load_month) FROM typed)) AS added_events
    FROM silver WHERE event_type IN ('purchase', 'refund') GROUP BY 1
)
SELECT *, CASE added_events WHEN 0 THEN 'untouched' WHEN event_count THEN 'new' ELSE 'restated' END
    AS day_status
FROM days
"""

FOUR_RUN_RECONCILIATION = f"""{LAYERS}, runs(run_no, as_of, job_version) AS (
    VALUES (1, TIMESTAMP '2025-02-15', '1.0.0'), (2, TIMESTAMP '2025-02-16', '1.0.0'),
        (3, TIMESTAMP '2025-02-16 12:00:00', '1.0.0')
    UNION ALL SELECT 4, greatest(TIMESTAMP '2025-05-01', max(arrived_at)), '1.1.0' FROM raw_events
), taken AS (
    SELECT (SELECT min(run_no) FROM runs WHERE as_of >= s.arrived_at) AS run_no, reason, copy_no
    FROM screened s LEFT JOIN valid USING (arrival_id)
), gated AS (
    SELECT * FROM runs JOIN silver ON arrived_at <= as_of
    QUALIFY count(*) OVER (PARTITION BY run_no) >= 5
), buyers AS (
    SELECT run_no, sum(CASE WHEN event_type = 'purchase' THEN amount
        WHEN event_type = 'refund' AND user_id IS NOT NULL THEN -amount END) AS money
    FROM gated GROUP BY run_no, user_id HAVING bool_or(event_type = 'purchase')
), sold AS (
    SELECT run_no, sum(amount) AS money FROM gated WHERE event_type = 'purchase'
    GROUP BY run_no, product
)
SELECT r.*, count(t.run_no) AS bronze_rows, count(reason) AS quarantined_rows,
    count(*) FILTER (copy_no > 1) AS duplicate_rows, count(*) FILTER (copy_no = 1) AS silver_rows,
    (SELECT count(*) FROM buyers WHERE run_no = r.run_no) AS gold_users,
    (SELECT coalesce(sum(money), 0)::DOUBLE FROM buyers WHERE run_no = r.run_no) AS net_spend,
    (SELECT count(*) FROM sold WHERE run_no = r.run_no) AS gold_products,
    (SELECT coalesce(sum(money), 0)::DOUBLE FROM sold WHERE run_no = r.run_no) AS total_revenue
FROM runs r LEFT JOIN taken t ON t.run_no = r.run_no GROUP BY r.run_no, as_of, job_version
"""

USERS_WITHOUT_LARGEST_FILES = f"""{LAYERS}, withdrawn AS (
    SELECT source_file FROM typed GROUP BY load_month, source_file
    QUALIFY row_number() OVER (PARTITION BY load_month ORDER BY count(*) DESC, source_file) = 1
), remaining AS (
    SELECT * FROM valid WHERE source_file NOT IN (FROM withdrawn)
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY copy_no) = 1
), sides AS (
    SELECT *, CASE WHEN event_type = 'purchase' THEN amount
        WHEN event_type = 'refund' AND user_id IS NOT NULL THEN -amount END AS net
    FROM (SELECT *, true AS was FROM silver UNION ALL SELECT *, false FROM remaining)
)
SELECT user_id, count(*) FILTER (source_file IN (FROM withdrawn)) AS withdrawn_events,
    count(*) FILTER (copy_no > 1) AS restored_events,
    CASE WHEN bool_or(was AND net > 0) THEN sum(net) FILTER (was) END::DOUBLE AS net_spend_before,
    CASE WHEN bool_or(NOT was AND net > 0) THEN sum(net) FILTER (NOT was) END::DOUBLE
        AS net_spend_after
FROM sides GROUP BY 1
"""

CURRENT_ROWS_BY_MONTH = f"""
SELECT table_name, load_month, count(*) AS row_count, count(*) AS key_count,
    sum(money::DECIMAL(38, 2))::DOUBLE AS amount_total
FROM (
    SELECT 'bronze', strftime(arrived_at, '%Y-%m'), NULL FROM raw_events
    UNION ALL SELECT 'current_events', last_load, amount FROM ({SILVER_CORRECTION_UPSERT})
    UNION ALL SELECT 'gold_products', last_load, total_revenue FROM ({GOLD_PRODUCT_UPSERT})
) AS stored(table_name, load_month, money) GROUP BY 1, 2
"""
