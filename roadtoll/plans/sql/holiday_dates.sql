-- Distinct national or Melbourne holiday dates, read as d/M/yyyy.
SELECT DISTINCT CAST(try_strptime(date, '%d/%m/%Y') AS DATE) AS holiday_date
FROM holiday_calendar
WHERE (national_holiday OR melbourne = 1) AND try_strptime(date, '%d/%m/%Y') IS NOT NULL
