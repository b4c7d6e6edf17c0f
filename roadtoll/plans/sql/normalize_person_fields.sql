-- Persons with blank seats as 'D', missing-value tokens as null and belt codes as integers.
WITH seated AS (
    SELECT * REPLACE (
        CASE WHEN regexp_full_match(seating_position, '\s*') THEN 'D' ELSE seating_position END AS seating_position)
    FROM person
), tokens AS (
    SELECT accident_no, person_id,
           CASE WHEN vehicle_id IN ('Unknown', 'Not Known', 'N/A', 'NK') THEN NULL ELSE vehicle_id END AS vehicle_id,
           CASE WHEN sex IN ('Unknown', 'Not Known', 'N/A', 'NK') THEN NULL ELSE sex END AS sex,
           CASE WHEN age_group IN ('Unknown', 'Not Known', 'N/A', 'NK') THEN NULL ELSE age_group END AS age_group,
           inj_level,
           CASE WHEN inj_level_desc IN ('Unknown', 'Not Known', 'N/A', 'NK') THEN NULL ELSE inj_level_desc END AS inj_level_desc,
           CASE WHEN seating_position IN ('Unknown', 'Not Known', 'N/A', 'NK') THEN NULL ELSE seating_position END AS seating_position,
           CASE WHEN helmet_belt_worn IN ('Unknown', 'Not Known', 'N/A', 'NK') THEN NULL ELSE helmet_belt_worn END AS helmet_belt_worn,
           road_user_type,
           CASE WHEN road_user_type_desc IN ('Unknown', 'Not Known', 'N/A', 'NK') THEN NULL ELSE road_user_type_desc END AS road_user_type_desc,
           CASE WHEN licence_state IN ('Unknown', 'Not Known', 'N/A', 'NK') THEN NULL ELSE licence_state END AS licence_state,
           CASE WHEN taken_hospital IN ('Unknown', 'Not Known', 'N/A', 'NK') THEN NULL ELSE taken_hospital END AS taken_hospital,
           ejected_code
    FROM seated
)
SELECT * REPLACE (
    CASE WHEN regexp_full_match(helmet_belt_worn, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim(helmet_belt_worn) AS INTEGER) END
        AS helmet_belt_worn)
FROM tokens
