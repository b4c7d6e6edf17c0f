-- Death and serious-injury shares per seating position and known protection class.
WITH p AS (
    SELECT CASE WHEN regexp_full_match(seating_position, '\s*') THEN 'D'
                WHEN seating_position IN ('Unknown', 'Not Known', 'N/A', 'NK') THEN NULL
                ELSE seating_position END AS seating_position,
           CASE WHEN regexp_full_match(helmet_belt_worn, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim(helmet_belt_worn) AS INTEGER) END
               AS belt,
           inj_level
    FROM person
), k AS (
    SELECT seating_position, CASE WHEN belt IN (1, 3, 6) THEN 0 WHEN belt IN (2, 4, 5, 7, 8) THEN 1 END AS unprotected,
           inj_level
    FROM p
)
SELECT seating_position, unprotected, count(*) AS persons, count(*) FILTER (WHERE inj_level = 1) AS killed,
       count(*) FILTER (WHERE inj_level <= 2) AS killed_or_serious,
       count(*) FILTER (WHERE inj_level = 1) / count(*) AS killed_share,
       count(*) FILTER (WHERE inj_level <= 2) / count(*) AS serious_share
FROM k
WHERE seating_position <> 'NA' AND unprotected IS NOT NULL AND inj_level IS NOT NULL
GROUP BY seating_position, unprotected
