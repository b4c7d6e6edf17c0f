-- Mantel-Haenszel risk ratio of going without a belt or helmet, each vehicle being a stratum.
WITH persons AS (
    SELECT DISTINCT *, TRY_CAST(trim(helmet_belt_worn) AS INTEGER) AS belt FROM person
    WHERE vehicle_id IS NOT NULL AND inj_level IS NOT NULL AND accident_no <> 'T20190000000'
), outcomes(outcome, worst) AS (VALUES ('killed', 1), ('killed_or_serious', 2)),
vehicles AS (
    SELECT outcome, CAST(count(*) AS DOUBLE) AS n,
           count(*) FILTER (WHERE belt IN (1, 3, 6)) AS p, count(*) FILTER (WHERE belt NOT IN (1, 3, 6)) AS q,
           count(*) FILTER (WHERE belt IN (1, 3, 6) AND inj_level <= worst) AS x,
           count(*) FILTER (WHERE belt NOT IN (1, 3, 6) AND inj_level <= worst) AS y
    FROM persons, outcomes WHERE belt IN (1, 2, 3, 4, 5, 6, 7, 8) GROUP BY outcome, accident_no, vehicle_id
), sums AS (
    SELECT outcome, count(*) AS vehicles, CAST(sum(n) AS BIGINT) AS persons, sum(y * p / n) AS r, sum(x * q / n) AS s,
           sum((p * q * (x + y) - x * y * n) / (n * n)) AS v
    FROM vehicles WHERE p > 0 AND q > 0 GROUP BY outcome
)
SELECT outcome, coalesce(vehicles, 0) AS vehicles, coalesce(persons, 0) AS persons,
       CASE WHEN r > 0 AND s > 0 THEN r / s END AS risk_ratio,
       CASE WHEN r > 0 AND s > 0 THEN r / s * exp(-1.959964 * sqrt(v / (r * s))) END AS ci_low,
       CASE WHEN r > 0 AND s > 0 THEN r / s * exp(1.959964 * sqrt(v / (r * s))) END AS ci_high
FROM outcomes LEFT JOIN sums USING (outcome)
