-- Dense codes of accident type descriptions in order of their smallest accident number.
WITH f AS (
    SELECT accident_type_desc, min(accident_no) AS first_accident_no
    FROM accident WHERE accident_type_desc IS NOT NULL GROUP BY accident_type_desc
)
SELECT accident_type_desc, first_accident_no,
       CAST(row_number() OVER (ORDER BY first_accident_no, accident_type_desc) - 1 AS INTEGER) AS code
FROM f
