"""DuckDB SQL equivalents of the packed transaction jobs."""

from tallyhouse.functions.sql import parse_amount_sql, parse_double_sql

_FIELDS_CTE = f"""
WITH RECURSIVE cut AS (
    SELECT *, row_number() OVER () AS row_no, string_split(raw_description, '-') AS f
    FROM packed_txns
), txns AS MATERIALIZED (SELECT *, {parse_double_sql("f[3]")} AS amount FROM cut)"""

PARSE_PACKED_TXNS = f"""{_FIELDS_CTE}
SELECT txn_id, customer_id, raw_description, f[1] AS transaction_type, f[2] AS category, amount,
    CASE f[1] WHEN 'PURCHASE' THEN amount WHEN 'REFUND' THEN -amount END AS net_effect
FROM txns
"""

PARSE_VARIABLE_FIELDS = f"""{_FIELDS_CTE}
SELECT txn_id, coalesce(len(f), 0)::INT AS field_count,
    CASE WHEN f IS NULL THEN 'missing' WHEN len(f) < 3 THEN 'short' WHEN len(f) = 3 THEN 'plain'
        ELSE 'extended' END AS shape,
    f[1] AS transaction_type, f[2] AS category, f[3] AS amount_text,
    coalesce(f[4:], []) AS extra_fields
FROM txns
"""

PARSE_PATTERN_FIELDS = """
SELECT txn_id, split_part(mentions[1], '/', 1)[2:] AS voucher_series,
    split_part(mentions[1], '/', 2) AS voucher_number,
    coalesce(len(mentions), 0)::INT AS mention_count
FROM (
    SELECT *, regexp_extract_all(raw_description, '#[A-Z]{2,4}/[0-9]+') AS mentions FROM packed_txns
)
"""

PARSE_DEPENDENT_FIELDS = f"""{_FIELDS_CTE}, walk AS (
    SELECT row_no, f, 4 AS i FROM txns WHERE len(f) >= 4
    UNION ALL
    SELECT row_no, f, i + CASE WHEN f[i] IN ('QTY', 'REF') THEN 2 ELSE 1 END
    FROM walk WHERE f[i] NOT IN ('NOTE', 'ADDR')
), tags AS (
    SELECT row_no, min(i) FILTER (f[i] = 'QTY') AS q, min(i) FILTER (f[i] = 'REF') AS r,
        min(i) FILTER (f[i] = 'NOTE') AS n, min(i) FILTER (f[i] = 'ADDR') AS a
    FROM walk GROUP BY 1
)
SELECT txn_id,
    CASE WHEN regexp_full_match(f[q + 1], '[0-9]{{1,9}}') THEN f[q + 1]::INT END AS quantity,
    f[r + 1] AS ref_txn_id,
    CASE WHEN n < len(f) THEN array_to_string(f[n + 1:], '-') END AS note,
    CASE WHEN a < len(f) THEN array_to_string(f[a + 1:], '-') END AS address
FROM txns LEFT JOIN tags USING (row_no)
"""

PARSE_WITH_LOOKUP = f"""{_FIELDS_CTE}, walk AS (
    SELECT txn_id, amount, f, 4 AS i FROM txns
    UNION ALL
    SELECT txn_id, amount, f,
        i + CASE WHEN value_kind IN ('text', 'amount', 'cents', 'percent') THEN 2 ELSE 1 END
    FROM walk LEFT JOIN txn_codes ON code = f[i]
    WHERE i < len(f) AND value_kind IS DISTINCT FROM 'rest'
), met AS (
    SELECT *, CASE WHEN value_kind IN ('text', 'amount', 'cents', 'percent') THEN f[i + 1]
        WHEN value_kind = 'rest' AND i < len(f) THEN array_to_string(f[i + 1:], '-') END AS taken
    FROM walk LEFT JOIN txn_codes ON code = f[i] WHERE i <= len(f)
)
SELECT txn_id, i AS field_no, f[i] AS code, coalesce(value_kind, 'unknown') AS value_kind,
    taken AS value_text,
    direction * CASE value_kind WHEN 'amount' THEN x WHEN 'cents' THEN x / 100
        WHEN 'percent' THEN amount * x / 100 END AS adjustment
FROM (SELECT *, {parse_double_sql("taken")} AS x FROM met)
"""

PACKED_REJECT_REPORT = f"""{_FIELDS_CTE}
SELECT CASE WHEN coalesce(raw_description, '') = '' THEN 'no_description'
        WHEN len(f) < 3 THEN 'too_few_fields' WHEN amount IS NULL THEN 'bad_amount'
        WHEN f[1] NOT IN ('PURCHASE', 'REFUND') THEN 'unknown_type' ELSE 'ok' END AS status,
    count(*) AS row_count, count(*) / (SELECT count(*) FROM packed_txns) AS row_share,
    count(DISTINCT customer_id) AS customer_count
FROM txns GROUP BY 1
"""

CUSTOMER_NET_EFFECT = f"""{_FIELDS_CTE}
SELECT customer_id, f[2] AS category, count(*) AS txn_count,
    coalesce(sum(cents) FILTER (f[1] = 'PURCHASE'), 0)::DOUBLE AS total_purchases,
    coalesce(sum(cents) FILTER (f[1] = 'REFUND'), 0)::DOUBLE AS total_refunds,
    sum(CASE WHEN f[1] = 'REFUND' THEN -cents ELSE cents END)::DOUBLE AS net_effect
FROM (SELECT *, {parse_amount_sql("f[3]", 28)} AS cents FROM txns)
WHERE f[1] IN ('PURCHASE', 'REFUND') AND cents IS NOT NULL GROUP BY 1, 2
"""
