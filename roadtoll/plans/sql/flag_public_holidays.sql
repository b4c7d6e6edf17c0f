-- 1 when the accident date is a holiday date, else 0.
WITH h AS (
    SELECT DISTINCT CAST(try_strptime(date, '%d/%m/%Y') AS DATE) AS d
    FROM holiday_calendar
    WHERE (national_holiday OR melbourne = 1) AND try_strptime(date, '%d/%m/%Y') IS NOT NULL
)
SELECT a.accident_no,
       CASE WHEN h.d IS NOT NULL THEN 1 ELSE 0 END AS public_holiday
FROM accident a
LEFT JOIN h ON h.d = CAST(try_strptime(a.accident_date, '%Y-%m-%d') AS DATE)
