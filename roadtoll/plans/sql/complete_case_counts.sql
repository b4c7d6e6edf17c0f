-- Rows of each raw crash table and rows with no null in any column.
SELECT 'accident' AS table_name, count(*) AS rows,
       count(*) FILTER (WHERE NOT list_bool_or([c IS NULL FOR c IN [COLUMNS(*)::VARCHAR]])) AS complete_rows
FROM accident
UNION ALL
SELECT 'person', count(*),
       count(*) FILTER (WHERE NOT list_bool_or([c IS NULL FOR c IN [COLUMNS(*)::VARCHAR]]))
FROM person
UNION ALL
SELECT 'vehicle', count(*),
       count(*) FILTER (WHERE NOT list_bool_or([c IS NULL FOR c IN [COLUMNS(*)::VARCHAR]]))
FROM vehicle
