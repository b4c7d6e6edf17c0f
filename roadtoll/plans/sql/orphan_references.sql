-- Rows whose references to the other crash tables do not resolve, per check.
SELECT 'person_without_accident' AS check_name, count(*) AS rows
FROM person p WHERE NOT EXISTS (SELECT 1 FROM accident a WHERE a.accident_no = p.accident_no)
UNION ALL
SELECT 'person_vehicle_missing', count(*)
FROM person p WHERE p.vehicle_id IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM vehicle v WHERE v.accident_no = p.accident_no AND v.vehicle_id = p.vehicle_id)
UNION ALL
SELECT 'vehicle_without_accident', count(*)
FROM vehicle v WHERE NOT EXISTS (SELECT 1 FROM accident a WHERE a.accident_no = v.accident_no)
UNION ALL
SELECT 'accident_without_person', count(*)
FROM accident a WHERE NOT EXISTS (SELECT 1 FROM person p WHERE p.accident_no = a.accident_no)
UNION ALL
SELECT 'revision_without_accident', count(*)
FROM accident_revision r WHERE NOT EXISTS (SELECT 1 FROM accident a WHERE a.accident_no = r.accident_no)
