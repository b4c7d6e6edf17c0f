-- Severely hurt drivers per make against those expected from all drivers of the same age band and speed zone.
WITH makes AS (
    SELECT accident_no, vehicle_id, min(vehicle_make) AS vehicle_make FROM vehicle
    GROUP BY ALL HAVING count(DISTINCT vehicle_make) = 1
), drivers AS (
    SELECT vehicle_make, speed_zone, CASE age_group WHEN '70' THEN '70+' ELSE age_group END AS band, CAST(inj_level IN (1, 2) AS INTEGER) AS hurt
    FROM (SELECT DISTINCT * FROM person) JOIN accident USING (accident_no) JOIN makes USING (accident_no, vehicle_id)
    WHERE road_user_type = 2 AND inj_level IS NOT NULL AND age_group <> 'Unknown' AND speed_zone NOT IN (777, 999)
), sums AS (
    SELECT vehicle_make, count(*) AS drivers, CAST(sum(hurt) AS BIGINT) AS severe, sum(share) AS expected
    FROM (SELECT *, avg(hurt) OVER (PARTITION BY speed_zone, band) AS share FROM drivers) GROUP BY vehicle_make
)
SELECT *, CASE WHEN expected > 0 THEN severe / expected END AS ratio,
       CASE WHEN expected > 0 THEN CASE WHEN severe = 0 THEN 0
            ELSE severe * pow(1 - 1 / (9 * severe) - 1.959964 / (3 * sqrt(severe)), 3) / expected END END AS ci_low,
       CASE WHEN expected > 0 THEN (severe + 1) * pow(1 - 1 / (9 * (severe + 1)) + 1.959964 / (3 * sqrt(severe + 1)), 3) / expected END AS ci_high
FROM sums
