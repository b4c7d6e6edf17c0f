-- Accidents whose stated person or death counts differ from their (deduplicated) person rows.
WITH p AS (SELECT DISTINCT * FROM person),
f AS (
    SELECT accident_no, count(*) AS persons_found, count(*) FILTER (WHERE inj_level = 1) AS killed_found
    FROM p GROUP BY accident_no
), j AS (
    SELECT a.accident_no, a.no_persons AS persons_stated, coalesce(f.persons_found, 0) AS persons_found,
           a.no_persons_killed AS killed_stated, coalesce(f.killed_found, 0) AS killed_found
    FROM accident a LEFT JOIN f ON a.accident_no = f.accident_no
)
SELECT * FROM j
WHERE persons_stated IS DISTINCT FROM persons_found OR killed_stated IS DISTINCT FROM killed_found
