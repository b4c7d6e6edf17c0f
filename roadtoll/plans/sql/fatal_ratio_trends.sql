-- Least-squares lines of fatal ratio on vehicle count and on mean known protection flag.
WITH p AS (
    SELECT accident_no,
           avg(CASE WHEN b IN (1, 3, 6) THEN 0.0 WHEN b IN (2, 4, 5, 7, 8) THEN 1.0 END) AS unprotected_ratio
    FROM (SELECT accident_no,
                 CASE WHEN regexp_full_match(helmet_belt_worn, '\s*[+-]?[0-9]+\s*')
                      THEN TRY_CAST(trim(helmet_belt_worn) AS INTEGER) END AS b
          FROM person)
    GROUP BY accident_no
), r AS (
    SELECT a.no_of_vehicles::DOUBLE AS no_of_vehicles, p.unprotected_ratio,
           CASE WHEN a.no_persons <> 0 THEN a.no_persons_killed::DOUBLE / a.no_persons END AS fatal_ratio
    FROM accident a JOIN p ON a.accident_no = p.accident_no
), s AS (
    SELECT 'no_of_vehicles' AS x, regr_count(fatal_ratio, no_of_vehicles) AS n, regr_sxx(fatal_ratio, no_of_vehicles) AS sxx,
           regr_syy(fatal_ratio, no_of_vehicles) AS syy, regr_sxy(fatal_ratio, no_of_vehicles) AS sxy,
           regr_slope(fatal_ratio, no_of_vehicles) AS slope, regr_intercept(fatal_ratio, no_of_vehicles) AS intercept
    FROM r
    UNION ALL
    SELECT 'unprotected_ratio', regr_count(fatal_ratio, unprotected_ratio), regr_sxx(fatal_ratio, unprotected_ratio),
           regr_syy(fatal_ratio, unprotected_ratio), regr_sxy(fatal_ratio, unprotected_ratio),
           regr_slope(fatal_ratio, unprotected_ratio), regr_intercept(fatal_ratio, unprotected_ratio)
    FROM r
)
SELECT x,
       CASE WHEN n >= 3 AND sxx > 0 THEN slope END AS slope,
       CASE WHEN n >= 3 AND sxx > 0 THEN intercept END AS intercept,
       CASE WHEN n >= 3 AND sxx > 0 AND syy > 0 THEN sxy / sqrt(sxx * syy) END AS r,
       CASE WHEN n >= 3 AND sxx > 0 AND syy > 0 THEN sxy * sxy / (sxx * syy) END AS r2,
       CASE WHEN n >= 3 AND sxx > 0 THEN sqrt(greatest(0.0, syy - sxy * sxy / sxx) / (n - 2) / sxx) END AS slope_se,
       CAST(n AS BIGINT) AS n
FROM s
