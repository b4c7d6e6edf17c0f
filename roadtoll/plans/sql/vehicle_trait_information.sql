-- Nearest-neighbour mutual information of measured vehicle traits with the death of someone in the vehicle.
WITH killed AS (
    SELECT DISTINCT accident_no, vehicle_id, 1 AS dead FROM person WHERE inj_level = 1
), v AS (
    SELECT coalesce(dead, 0) AS dead, vehicle_year_manuf, vehicle_weight, tare_weight, carry_capacity, cubic_capacity, seating_capacity
    FROM vehicle LEFT JOIN killed USING (accident_no, vehicle_id)
), g AS (
    SELECT trait, dead, x, count(*) AS n
    FROM (UNPIVOT v ON vehicle_year_manuf, vehicle_weight, tare_weight, carry_capacity, cubic_capacity, seating_capacity INTO NAME trait VALUE x)
    WHERE NOT isnan(x) GROUP BY ALL
), placed AS (
    SELECT *, row_number() OVER (PARTITION BY trait, dead ORDER BY x) AS place FROM g
), p AS (  -- the three nearest rows alike have one of three distinct values on either side
    SELECT a.trait, a.dead, a.x, a.n, abs(a.x - b.x) AS d, b.n - CAST(a.x = b.x AS INTEGER) AS others
    FROM (SELECT *, unnest(range(-3, 4)) AS step FROM placed) a
    JOIN placed b ON a.trait = b.trait AND a.dead = b.dead AND a.place + a.step = b.place
), c AS (
    SELECT *, sum(others) OVER (PARTITION BY trait, dead, x ORDER BY d RANGE UNBOUNDED PRECEDING) AS k FROM p
), alike AS (
    SELECT trait, dead, x, any_value(n) AS n, min(d) AS d, min(k) AS k FROM c WHERE k >= 3 GROUP BY trait, dead, x
), upto AS (
    SELECT trait, x, sum(sum(n)) OVER (PARTITION BY trait ORDER BY x) AS total FROM g GROUP BY trait, x
), nearest AS (
    SELECT alike.trait, alike.n, alike.k, high.total - coalesce(low.total, 0) - 1 AS m
    FROM alike ASOF JOIN upto high ON alike.trait = high.trait AND alike.x + alike.d >= high.x
    ASOF LEFT JOIN upto low ON alike.trait = low.trait AND alike.x - alike.d > low.x
), h AS (  -- digamma of i, but for a constant that cancels out
    SELECT i, coalesce(sum(1.0::DOUBLE / (i - 1)) FILTER (WHERE i > 1) OVER (ORDER BY i), 0) AS psi
    FROM (SELECT unnest(range(1, (SELECT count(*) + 2 FROM vehicle))) AS i)
), sizes AS (
    SELECT trait, sum(n) AS total, coalesce(sum(n) FILTER (WHERE dead = 1), 0) AS ones FROM g GROUP BY trait
), sums AS (
    SELECT trait, sum(n * (hk.psi - hm.psi)) AS s FROM nearest JOIN h hk ON hk.i = k JOIN h hm ON hm.i = m GROUP BY trait
)
SELECT t.trait, CAST(coalesce(total, 0) AS BIGINT) AS "rows", CAST(coalesce(ones, 0) AS BIGINT) AS killed,
       CASE WHEN ones > 3 AND total - ones > 3 THEN ha.psi + (s - ones * h1.psi - (total - ones) * h0.psi) / total END AS mi
FROM (SELECT unnest(['vehicle_year_manuf', 'vehicle_weight', 'tare_weight', 'carry_capacity', 'cubic_capacity', 'seating_capacity']) AS trait) t
LEFT JOIN sizes USING (trait) LEFT JOIN sums USING (trait)
LEFT JOIN h ha ON ha.i = total LEFT JOIN h h1 ON h1.i = ones LEFT JOIN h h0 ON h0.i = total - ones
