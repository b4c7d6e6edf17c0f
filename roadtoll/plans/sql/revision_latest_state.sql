-- Latest message per accident by (revised_at, update_id), re-deliveries counted once.
WITH u AS (SELECT DISTINCT ON (update_id) * FROM accident_revision ORDER BY update_id),
r AS (
    SELECT *, row_number() OVER (PARTITION BY accident_no ORDER BY revised_at DESC, update_id DESC) AS rk,
           count(*) OVER (PARTITION BY accident_no) AS messages
    FROM u
)
SELECT accident_no, update_id, revised_at, op, severity, no_persons_killed, no_persons_inj_2, no_persons_inj_3,
       no_persons_not_inj, no_persons, speed_zone, messages
FROM r WHERE rk = 1
