-- Accidents with the weekday number taken from its name, a holiday flag and an intersection flag.
WITH h AS (
    SELECT DISTINCT CAST(try_strptime(date, '%d/%m/%Y') AS DATE) AS d
    FROM holiday_calendar
    WHERE (national_holiday OR melbourne = 1) AND try_strptime(date, '%d/%m/%Y') IS NOT NULL
)
SELECT a.* REPLACE (
           CASE a.day_week_desc WHEN 'Sunday' THEN 1 WHEN 'Monday' THEN 2 WHEN 'Tuesday' THEN 3
               WHEN 'Wednesday' THEN 4 WHEN 'Thursday' THEN 5 WHEN 'Friday' THEN 6 WHEN 'Saturday' THEN 7 END
               AS day_of_week),
       CASE WHEN h.d IS NOT NULL THEN 1 ELSE 0 END AS public_holiday,
       CASE WHEN a.road_geometry IN (1, 2, 3, 4) THEN 1 ELSE 0 END AS at_intersection
FROM accident a
LEFT JOIN h ON h.d = CAST(try_strptime(a.accident_date, '%Y-%m-%d') AS DATE)
