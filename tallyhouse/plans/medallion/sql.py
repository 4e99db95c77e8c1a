"""DuckDB SQL for the medallion layers and their audits."""

from tallyhouse.functions.sql import parse_amount_sql, parse_timestamp_sql

LAYERS = f"""
WITH typed AS (
    SELECT *, {parse_amount_sql("amount")} AS cents, {parse_timestamp_sql("event_ts")} AS ts,
        strftime(arrived_at, '%Y-%m') AS load_month
    FROM raw_events
), screened AS (
    SELECT *, CASE WHEN cents IS NULL THEN 'null_amount' WHEN cents <= 0 THEN 'non_positive_amount'
        WHEN ts IS NULL THEN 'invalid_timestamp' END AS reason
    FROM typed
), valid AS (
    SELECT * EXCLUDE (cents, ts, reason) REPLACE (cents AS amount, ts AS event_ts),
        row_number() OVER (PARTITION BY event_id ORDER BY arrived_at, arrival_id) AS copy_no
    FROM screened WHERE reason IS NULL
), silver AS (SELECT * FROM valid WHERE copy_no = 1),
purchases AS (SELECT * FROM silver WHERE event_type = 'purchase'),
refunds AS (SELECT * FROM silver WHERE event_type = 'refund'),
gold_users AS (
    SELECT user_id, p.total AS total_purchases, p.n AS purchase_count,
        coalesce(r.total, 0) AS total_refunds, coalesce(r.n, 0) AS refund_count,
        p.total - coalesce(r.total, 0) AS net_spend
    FROM (SELECT user_id, sum(amount) AS total, count(event_id) AS n FROM purchases GROUP BY 1) p
    LEFT JOIN (SELECT user_id, sum(amount) AS total, count(event_id) AS n FROM refunds GROUP BY 1) r
        USING (user_id)
), gold_products AS (
    SELECT product, sum(amount) AS total_revenue, count(event_id) AS order_count,
        sum(amount)::DOUBLE / count(*) AS avg_price, max(load_month) AS last_load
    FROM purchases GROUP BY 1
)"""

MEDALLION_RUN = f"""{LAYERS}
SELECT 'bronze' AS layer, count(*) AS row_count, NULL::DOUBLE AS amount_total FROM raw_events
UNION ALL SELECT 'quarantine', count(reason), NULL FROM screened
UNION ALL SELECT 'duplicates', count(*), NULL FROM valid WHERE copy_no > 1
UNION ALL SELECT 'silver', count(*), sum(amount)::DOUBLE FROM silver
UNION ALL SELECT 'gold_users', count(*), sum(net_spend)::DOUBLE FROM gold_users
UNION ALL SELECT 'gold_products', count(*), sum(total_revenue)::DOUBLE FROM gold_products
UNION ALL SELECT 'enriched', count(*), sum(amount)::DOUBLE
    FROM silver JOIN product_catalogue USING (product)
"""

BRONZE_WITHOUT_TIMESTAMP = "SELECT *, '1.0.0' AS job_version FROM raw_events"

QUARANTINE_WITHOUT_TIMESTAMP = f"""{LAYERS}
SELECT arrival_id, event_id, user_id, event_type, product, amount, event_ts, source_file,
    reason AS rejection_reason
FROM screened WHERE reason IS NOT NULL
"""

SILVER_EVENTS = f"""{LAYERS}
SELECT event_id, user_id, event_type, product, amount::DOUBLE AS amount, event_ts, arrival_id,
    source_file
FROM silver
"""

GOLD_USER_SUMMARY = f"""{LAYERS}
SELECT user_id, total_purchases::DOUBLE AS total_purchases, purchase_count,
    total_refunds::DOUBLE AS total_refunds, refund_count, net_spend::DOUBLE AS net_spend
FROM gold_users
"""

GOLD_PRODUCT_PERFORMANCE = f"""{LAYERS}
SELECT product, total_revenue::DOUBLE AS total_revenue, order_count, avg_price FROM gold_products
"""

ENRICHED_EVENTS = f"""{LAYERS}
SELECT event_id, user_id, product, category, brand, amount::DOUBLE AS amount
FROM silver JOIN product_catalogue USING (product)
"""

DUPLICATE_EVENT_LOG = f"""{LAYERS}
SELECT k.event_id, k.arrival_id AS kept_arrival_id, count(*) AS dropped_count,
    count(*) FILTER (
        d.user_id IS DISTINCT FROM k.user_id OR d.event_type IS DISTINCT FROM k.event_type
        OR d.product IS DISTINCT FROM k.product OR d.amount <> k.amount OR d.event_ts <> k.event_ts
    ) AS conflicting_count,
    max(d.arrived_at) AS last_arrived_at
FROM silver k JOIN valid d ON d.event_id IS NOT DISTINCT FROM k.event_id AND d.copy_no > 1
GROUP BY 1, 2
"""

LOAD_ACCOUNTING = f"""{LAYERS}
SELECT s.source_file, count(*) AS bronze_rows,
    count(*) FILTER (reason = 'null_amount') AS null_amount_rows,
    count(*) FILTER (reason = 'non_positive_amount') AS non_positive_rows,
    count(*) FILTER (reason = 'invalid_timestamp') AS invalid_timestamp_rows,
    count(*) FILTER (copy_no > 1) AS duplicate_rows, count(*) FILTER (copy_no = 1) AS silver_rows
FROM screened s LEFT JOIN valid USING (arrival_id) GROUP BY 1
"""

EVENT_FAULT_PROFILE = f"""{LAYERS}
SELECT coalesce(nullif(concat_ws(',',
        CASE WHEN amount IS NULL THEN 'null_amount' WHEN cents IS NULL THEN 'malformed_amount'
            WHEN cents <= 0 THEN 'non_positive_amount' END,
        CASE WHEN ts IS NULL THEN 'invalid_timestamp' END,
        CASE WHEN event_id IS NULL THEN 'null_event_id' END,
        CASE WHEN user_id IS NULL THEN 'null_user_id' END,
        CASE WHEN product IS NULL THEN 'null_product' END), ''), 'none') AS faults,
    count(*) AS row_count, count(*) / (SELECT count(*) FROM raw_events) AS row_share,
    min(arrival_id) AS example_arrival_id
FROM typed GROUP BY 1
"""

ARRIVAL_DELAY_PROFILE = f"""{LAYERS}
SELECT hours AS allowance_hours, count(arrival_id) AS late_rows,
    count(arrival_id) / (SELECT nullif(count(*), 0) FROM valid) AS late_share,
    coalesce(sum(amount), 0)::DOUBLE AS late_amount
FROM (VALUES (0), (1), (24), (168), (720)) allowances(hours)
LEFT JOIN valid ON arrived_at > event_ts + to_hours(hours)
GROUP BY 1
"""

QUALITY_GATE_BY_FILE = f"""{LAYERS}
SELECT source_file, bronze_rows, coalesce(n, 0) AS valid_events, coalesce(n, 0) >= 5 AS passed,
    CASE WHEN n >= 5 THEN n ELSE 0 END AS published_rows
FROM (SELECT source_file, count(*) AS bronze_rows FROM raw_events GROUP BY 1)
LEFT JOIN (
    SELECT source_file, count(*) AS n FROM (SELECT DISTINCT source_file, event_id FROM valid)
    GROUP BY 1
) USING (source_file)
"""
