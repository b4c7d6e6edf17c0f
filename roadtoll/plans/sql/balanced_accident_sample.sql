-- All lethal accidents with persons plus as many non-lethal ones with the smallest hash draws.
WITH p AS (SELECT DISTINCT accident_no FROM person),
r AS (
    SELECT a.accident_no, CASE WHEN a.no_persons_killed > 0 THEN 1 ELSE 0 END AS is_lethal
    FROM accident a JOIN p ON a.accident_no = p.accident_no
), ranked AS (
    SELECT accident_no, is_lethal,
           row_number() OVER (ORDER BY ('0x' || substr(md5('42|balance|' || accident_no), 1, 13))::BIGINT,
                                       accident_no) AS rk
    FROM r WHERE is_lethal = 0
)
SELECT accident_no, is_lethal FROM r WHERE is_lethal = 1
UNION ALL
SELECT accident_no, is_lethal FROM ranked WHERE rk <= (SELECT count(*) FROM r WHERE is_lethal = 1)
