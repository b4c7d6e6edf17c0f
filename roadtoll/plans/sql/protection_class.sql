-- Belt or helmet code as an integer and the protection class it implies.
WITH b AS (
    SELECT accident_no, person_id,
           CASE WHEN regexp_full_match(helmet_belt_worn, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim(helmet_belt_worn) AS INTEGER) END
               AS helmet_belt_worn
    FROM person
)
SELECT accident_no, person_id, helmet_belt_worn,
       CASE WHEN helmet_belt_worn IN (1, 3, 6) THEN 0 WHEN helmet_belt_worn IN (2, 4, 5, 7, 8) THEN 1 END AS unprotected
FROM b
