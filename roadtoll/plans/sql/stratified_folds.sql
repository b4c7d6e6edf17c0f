-- Four folds over the training rows: per class (rank - 1) mod 4 by hash draw.
WITH p AS (SELECT DISTINCT accident_no FROM person),
r AS (
    SELECT a.accident_no, CASE WHEN a.no_persons_killed > 0 THEN 1 ELSE 0 END AS is_lethal
    FROM accident a JOIN p ON a.accident_no = p.accident_no
), neg AS (
    SELECT accident_no, is_lethal,
           row_number() OVER (ORDER BY ('0x' || substr(md5('42|balance|' || accident_no), 1, 13))::BIGINT,
                                       accident_no) AS rk
    FROM r WHERE is_lethal = 0
), sample AS (
    SELECT accident_no, is_lethal FROM r WHERE is_lethal = 1
    UNION ALL
    SELECT accident_no, is_lethal FROM neg WHERE rk <= (SELECT count(*) FROM r WHERE is_lethal = 1)
), split AS (
    SELECT accident_no, is_lethal,
           row_number() OVER (PARTITION BY is_lethal
                              ORDER BY ('0x' || substr(md5('42|split|' || accident_no), 1, 13))::BIGINT, accident_no) AS rk,
           count(*) OVER (PARTITION BY is_lethal) AS n
    FROM sample
), train AS (
    SELECT accident_no, is_lethal FROM split WHERE rk > ceil(0.2 * n)
)
SELECT accident_no, is_lethal,
       CAST((row_number() OVER (PARTITION BY is_lethal
             ORDER BY ('0x' || substr(md5('42|fold|' || accident_no), 1, 13))::BIGINT, accident_no) - 1) % 4 AS INTEGER)
           AS fold
FROM train
