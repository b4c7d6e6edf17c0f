-- Weekday number from the weekday name, with the raw number and whether it changed.
WITH r AS (
    SELECT accident_no, day_of_week AS day_of_week_raw,
           CASE day_week_desc WHEN 'Sunday' THEN 1 WHEN 'Monday' THEN 2 WHEN 'Tuesday' THEN 3
               WHEN 'Wednesday' THEN 4 WHEN 'Thursday' THEN 5 WHEN 'Friday' THEN 6 WHEN 'Saturday' THEN 7 END
               AS day_of_week
    FROM accident
)
SELECT accident_no, day_of_week_raw, day_of_week, day_of_week IS DISTINCT FROM day_of_week_raw AS changed
FROM r
