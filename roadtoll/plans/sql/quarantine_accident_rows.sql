-- Accident rows failing at least one check, with the sorted codes of the failed checks.
WITH c AS (
    SELECT accident_no, list_sort(list_filter([
        CASE WHEN try_strptime(accident_date, '%Y-%m-%d') IS NULL THEN 'bad_date' END,
        CASE WHEN try_strptime(accident_time, '%H:%M:%S') IS NULL THEN 'bad_time' END,
        CASE WHEN speed_zone IS NULL OR speed_zone IN (777, 999) THEN 'unknown_speed' END,
        CASE WHEN no_persons_killed IS NULL OR no_persons_inj_2 IS NULL OR no_persons_inj_3 IS NULL
                  OR no_persons_not_inj IS NULL OR no_persons IS NULL
                  OR no_persons_killed + no_persons_inj_2 + no_persons_inj_3 + no_persons_not_inj <> no_persons
             THEN 'count_mismatch' END,
        CASE WHEN (CASE day_week_desc WHEN 'Sunday' THEN 1 WHEN 'Monday' THEN 2 WHEN 'Tuesday' THEN 3
                       WHEN 'Wednesday' THEN 4 WHEN 'Thursday' THEN 5 WHEN 'Friday' THEN 6 WHEN 'Saturday' THEN 7 END)
                  IS NULL
                  OR (CASE day_week_desc WHEN 'Sunday' THEN 1 WHEN 'Monday' THEN 2 WHEN 'Tuesday' THEN 3
                       WHEN 'Wednesday' THEN 4 WHEN 'Thursday' THEN 5 WHEN 'Friday' THEN 6 WHEN 'Saturday' THEN 7 END)
                     IS DISTINCT FROM day_of_week
             THEN 'weekday_mismatch' END,
        CASE WHEN (no_persons_killed > 0 AND severity IS DISTINCT FROM 1) OR (no_persons_killed = 0 AND severity = 1)
             THEN 'severity_mismatch' END
    ], lambda x: x IS NOT NULL)) AS reasons
    FROM accident
)
SELECT accident_no, reasons FROM c WHERE len(reasons) > 0
