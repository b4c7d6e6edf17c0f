-- Accident table with the latest revision per accident applied: delete, update (null keeps old) or insert.
WITH u AS (SELECT DISTINCT ON (update_id) * FROM accident_revision ORDER BY update_id),
l AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY accident_no ORDER BY revised_at DESC, update_id DESC) AS rk FROM u)
    WHERE rk = 1
)
SELECT coalesce(a.accident_no, l.accident_no) AS accident_no, a.accident_date, a.accident_time, a.accident_type,
       a.accident_type_desc, a.day_of_week, a.day_week_desc, a.dca_code, a.dca_desc, a.light_condition, a.node_id,
       a.no_of_vehicles,
       coalesce(l.no_persons_killed, a.no_persons_killed) AS no_persons_killed,
       coalesce(l.no_persons_inj_2, a.no_persons_inj_2) AS no_persons_inj_2,
       coalesce(l.no_persons_inj_3, a.no_persons_inj_3) AS no_persons_inj_3,
       coalesce(l.no_persons_not_inj, a.no_persons_not_inj) AS no_persons_not_inj,
       coalesce(l.no_persons, a.no_persons) AS no_persons,
       a.police_attend, a.road_geometry, a.road_geometry_desc,
       coalesce(l.severity, a.severity) AS severity,
       coalesce(l.speed_zone, a.speed_zone) AS speed_zone,
       a.rma, l.update_id AS last_update_id, l.revised_at
FROM accident a FULL OUTER JOIN l ON a.accident_no = l.accident_no
WHERE l.op IS DISTINCT FROM 'D'
