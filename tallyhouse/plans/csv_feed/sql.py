"""DuckDB reference queries for the CSV jobs."""

from tallyhouse.functions.sql import parse_amount_sql, parse_timestamp_sql

_COLUMN_NAMES = ["event_id", "user_id", "event_type", "product", "amount", "event_ts"]
_HEADER = ",".join(_COLUMN_NAMES)
_RECORD_PATTERN = ",".join(['("(?:[^"]|"")*"|[^,"]*)'] * len(_COLUMN_NAMES))
_UNQUOTED_FIELDS = ", ".join(
    f"""CASE WHEN status = 'ok' THEN nullif(CASE WHEN f.{name} LIKE '"%'
        THEN replace(f.{name}[2:-2], '""', '"') ELSE f.{name} END, '') END AS {name}"""
    for name in _COLUMN_NAMES
)

CSV_HEADER_CHECK = f"""
SELECT source_file,
    CASE WHEN missing <> [] THEN 'missing' WHEN extra <> [] THEN 'extra'
        WHEN header = {_COLUMN_NAMES} THEN 'ok' ELSE 'reordered' END AS status,
    missing AS missing_columns, extra AS extra_columns, line_count
FROM (
    SELECT *, [n FOR n IN {_COLUMN_NAMES} IF NOT list_contains(header, n)] AS missing,
        [n FOR n IN header IF NOT list_contains({_COLUMN_NAMES}, n)] AS extra
    FROM (
        SELECT source_file, string_split(arg_min(line_text, line_id), ',') AS header,
            count(*) - 1 AS line_count
        FROM event_lines GROUP BY 1
    )
)
"""

CSV_INGEST = f"""
SELECT source_file, status, {_UNQUOTED_FIELDS}, CASE WHEN status <> 'ok' THEN line_text END AS raw_line
FROM (
    SELECT *, regexp_extract(line_text, '^{_RECORD_PATTERN}$', {_COLUMN_NAMES}) AS f,
        CASE WHEN first(line_text) OVER (PARTITION BY source_file ORDER BY line_id) <> '{_HEADER}'
            THEN 'bad_header'
            WHEN regexp_full_match(line_text, '{_RECORD_PATTERN}') THEN 'ok' ELSE 'corrupt' END AS status
    FROM event_lines
) WHERE line_text NOT IN ('', '{_HEADER}')
"""

MEDALLION_FROM_FILES = f"""
WITH typed AS (
    SELECT *, {parse_amount_sql("amount")} AS cents, {parse_timestamp_sql("event_ts")} AS ts FROM ({CSV_INGEST})
), silver AS (
    SELECT * FROM typed WHERE cents > 0 AND ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY event_id
        ORDER BY ts, cents, event_type NULLS FIRST, product NULLS FIRST, user_id NULLS FIRST) = 1
)
SELECT product, sum(cents)::DOUBLE AS total_revenue, count(event_id) AS order_count,
    sum(cents)::DOUBLE / count(*) AS avg_price
FROM silver WHERE event_type = 'purchase' GROUP BY 1
"""
