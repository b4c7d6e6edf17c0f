-- Fatal-crash share of vehicles per 5-year age band at the time of the crash.
WITH j AS (
    SELECT year(try_strptime(a.accident_date, '%Y-%m-%d')) - CAST(v.vehicle_year_manuf AS INTEGER) AS age, a.severity
    FROM vehicle v JOIN accident a ON a.accident_no = v.accident_no
    WHERE v.vehicle_year_manuf IS NOT NULL
), b AS (
    SELECT CAST(floor(age / 5) * 5 AS INTEGER) AS age_band_start, severity FROM j WHERE age >= 0
)
SELECT age_band_start, age_band_start + 4 AS age_band_end, count(*) AS vehicles,
       count(*) FILTER (WHERE severity = 1) AS fatal_vehicles,
       count(*) FILTER (WHERE severity = 1) / count(*) AS fatal_share
FROM b GROUP BY age_band_start
