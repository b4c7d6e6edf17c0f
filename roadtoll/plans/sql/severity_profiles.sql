-- Mean, median, sample std, min, max and count of each measure per severity level.
WITH base AS (
        SELECT severity,
               CAST(CASE WHEN speed_zone NOT IN (777, 999) THEN speed_zone END AS DOUBLE) AS speed_zone,
               CAST(no_of_vehicles AS DOUBLE) AS no_of_vehicles, CAST(no_persons AS DOUBLE) AS no_persons,
               CAST(no_persons_killed AS DOUBLE) AS no_persons_killed, CAST(no_persons_inj_2 AS DOUBLE) AS no_persons_inj_2,
               CAST(no_persons_inj_3 AS DOUBLE) AS no_persons_inj_3
        FROM accident WHERE severity IS NOT NULL
), v AS (
    SELECT * FROM base UNPIVOT INCLUDE NULLS (
        v FOR measure IN (speed_zone, no_of_vehicles, no_persons, no_persons_killed, no_persons_inj_2, no_persons_inj_3))
)
SELECT severity, measure, avg(v) AS mean, median(v) AS median, stddev_samp(v) AS std_dev, min(v) AS min,
       max(v) AS max, count(v) AS count
FROM v GROUP BY severity, measure
