-- Per raw table and column: rows, nulls, blank texts, missing-value tokens and distinct non-null values.
WITH v AS (
    SELECT 'accident' AS table_name, column_name, value
    FROM (SELECT COLUMNS(*)::VARCHAR FROM accident) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'person', column_name, value
    FROM (SELECT COLUMNS(*)::VARCHAR FROM person) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'vehicle', column_name, value
    FROM (SELECT COLUMNS(*)::VARCHAR FROM vehicle) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'holiday_calendar', column_name, value
    FROM (SELECT COLUMNS(*)::VARCHAR FROM holiday_calendar) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
), types AS (
    SELECT table_name, column_name, data_type = 'VARCHAR' AS is_text
    FROM information_schema.columns
    WHERE table_name IN ('accident', 'person', 'vehicle', 'holiday_calendar')
)
SELECT v.table_name, v.column_name, count(*) AS rows, count(*) FILTER (WHERE v.value IS NULL) AS nulls,
       count(*) FILTER (WHERE t.is_text AND regexp_full_match(v.value, '\s*')) AS blanks,
       count(*) FILTER (WHERE t.is_text AND v.value IN ('Unknown', 'Not Known', 'N/A', 'NK', 'NA', 'NaN', 'nan', '#VALUE!'))
           AS tokens,
       count(DISTINCT v.value) AS distinct_values
FROM v JOIN types t ON v.table_name = t.table_name AND v.column_name = t.column_name
GROUP BY v.table_name, v.column_name
