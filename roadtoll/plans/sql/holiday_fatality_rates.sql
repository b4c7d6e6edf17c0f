-- Fatal share and deaths per accident on holiday dates against other days.
WITH h AS (
    SELECT DISTINCT CAST(try_strptime(date, '%d/%m/%Y') AS DATE) AS d
    FROM holiday_calendar
    WHERE (national_holiday OR melbourne = 1) AND try_strptime(date, '%d/%m/%Y') IS NOT NULL
), a AS (
    SELECT CASE WHEN h.d IS NOT NULL THEN 1 ELSE 0 END AS public_holiday, x.severity, x.no_persons_killed
    FROM accident x LEFT JOIN h ON h.d = CAST(try_strptime(x.accident_date, '%Y-%m-%d') AS DATE)
)
SELECT public_holiday, count(*) AS accidents, count(*) FILTER (WHERE severity = 1) AS fatal_accidents,
       count(*) FILTER (WHERE severity = 1) / count(*) AS fatal_share,
       coalesce(sum(no_persons_killed), 0) AS persons_killed,
       coalesce(sum(no_persons_killed), 0) / count(*) AS killed_per_accident
FROM a GROUP BY public_holiday
