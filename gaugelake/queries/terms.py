"""DuckDB CTEs and SQL fragments shared by the ``_SQL`` constants."""

READING_COLUMNS_SQL = "reading_time, item, reading_value, source_file, created_at"
MONTH_COLUMNS_SQL = (
    "year(reading_time)::INT AS reading_year, month(reading_time)::INT AS reading_month"
)

COMMON_CTES_SQL = rf"""
WITH RECURSIVE
spellings AS (
    SELECT reading_value, reading_value::DOUBLE AS reading_number
    FROM (SELECT reading_value FROM stored_readings UNION SELECT reading_value FROM staged_readings)
    WHERE length(reading_value) <= 40
      AND regexp_full_match(reading_value, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]{{1,2}})?')
),
stored AS (
    SELECT {READING_COLUMNS_SQL}, reading_number FROM stored_readings LEFT JOIN spellings USING (reading_value)
),
current_rows AS (
    SELECT * FROM stored
    QUALIFY row_number() OVER (
        PARTITION BY reading_time, item ORDER BY created_at DESC, source_file DESC, reading_value DESC NULLS LAST) = 1
),
points AS (
    SELECT * FROM current_rows WHERE reading_time IS NOT NULL AND reading_number IS NOT NULL
),
staged AS (
    SELECT CASE WHEN regexp_full_match(time_text, '\d{{4}}/\d\d?/\d\d? \d\d?:\d\d?:[0-5]?\d')
                     AND time_text NOT LIKE '0000%'
                THEN try_strptime(time_text, '%Y/%m/%d %H:%M:%S') END AS reading_time,
           item, reading_value, source_file, created_at, reading_number, seq_no
    FROM staged_readings LEFT JOIN spellings USING (reading_value)
    WHERE time_text IS NULL OR reading_time IS NOT NULL
),
batch AS (
    SELECT * FROM staged QUALIFY row_number() OVER (PARTITION BY reading_time, item ORDER BY seq_no) = 1
),
pooled AS (
    SELECT * FROM staged UNION ALL BY NAME SELECT * FROM stored
)"""

IS_LATEST_SQL = """row_number() OVER (
    PARTITION BY reading_time, item
    ORDER BY created_at DESC, seq_no NULLS LAST, source_file DESC, reading_value DESC NULLS LAST) = 1"""

UPSERTED_SQL = f"SELECT * FROM (SELECT * FROM batch UNION ALL BY NAME SELECT * FROM stored) QUALIFY {IS_LATEST_SQL}"
