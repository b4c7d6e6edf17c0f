-- Per accident: person rows, mean known protection flag, and age band and sex shares.
WITH p AS (
    SELECT accident_no, sex,
           CASE WHEN age_group = '70' THEN '70+' ELSE age_group END AS band,
           CASE WHEN regexp_full_match(helmet_belt_worn, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim(helmet_belt_worn) AS INTEGER) END
               AS belt
    FROM person
)
SELECT accident_no, count(*) AS persons,
       avg(CASE WHEN belt IN (1, 3, 6) THEN 0.0 WHEN belt IN (2, 4, 5, 7, 8) THEN 1.0 END) AS unprotected_ratio,
       avg(CASE WHEN band = '13-15' THEN 1.0 ELSE 0.0 END) AS age_13_15,
       avg(CASE WHEN band = '16-17' THEN 1.0 ELSE 0.0 END) AS age_16_17,
       avg(CASE WHEN band = '18-21' THEN 1.0 ELSE 0.0 END) AS age_18_21,
       avg(CASE WHEN band = '22-25' THEN 1.0 ELSE 0.0 END) AS age_22_25,
       avg(CASE WHEN band = '26-29' THEN 1.0 ELSE 0.0 END) AS age_26_29,
       avg(CASE WHEN band = '30-39' THEN 1.0 ELSE 0.0 END) AS age_30_39,
       avg(CASE WHEN band = '40-49' THEN 1.0 ELSE 0.0 END) AS age_40_49,
       avg(CASE WHEN band = '50-59' THEN 1.0 ELSE 0.0 END) AS age_50_59,
       avg(CASE WHEN band = '60-64' THEN 1.0 ELSE 0.0 END) AS age_60_64,
       avg(CASE WHEN band = '65-69' THEN 1.0 ELSE 0.0 END) AS age_65_69,
       avg(CASE WHEN band = '70+' THEN 1.0 ELSE 0.0 END) AS age_70_plus,
       avg(CASE WHEN sex = 'F' THEN 1.0 ELSE 0.0 END) AS sex_f,
       avg(CASE WHEN sex = 'M' THEN 1.0 ELSE 0.0 END) AS sex_m,
       avg(CASE WHEN sex = 'U' THEN 1.0 ELSE 0.0 END) AS sex_u
FROM p
GROUP BY accident_no
