-- Vehicles with recoded body styles, then 'Not Applicable' descriptions and type 18 repaired.
WITH recoded AS (
    SELECT * REPLACE (
        CASE vehicle_body_style WHEN 'OF SHD' THEN 'OF/SHD' WHEN 'SEDAN' THEN 'SED' ELSE vehicle_body_style END
            AS vehicle_body_style)
    FROM vehicle
), described AS (
    SELECT * REPLACE (
        CASE WHEN vehicle_type_desc = 'Not Applicable' THEN coalesce(CASE vehicle_body_style
            WHEN 'P MVR' THEN 'Prime Mover (No of Trailers Unknown)'
            WHEN 'CONVRT' THEN 'Prime Mover (No of Trailers Unknown)'
            WHEN 'WAGON' THEN 'Station Wagon'
            WHEN 'S WAG' THEN 'Station Wagon'
            WHEN 'TRAY' THEN 'Utility'
            WHEN 'TIPPER' THEN 'Heavy Vehicle'
            WHEN 'SKIP C' THEN 'Heavy Vehicle'
            WHEN 'SED' THEN 'Car' END, vehicle_type_desc)
        ELSE vehicle_type_desc END AS vehicle_type_desc)
    FROM recoded
)
SELECT * REPLACE (
    CASE WHEN vehicle_type = 18 THEN coalesce(CASE vehicle_type_desc
        WHEN 'Prime Mover (No of Trailers Unknown)' THEN 6
        WHEN 'Station Wagon' THEN 2
        WHEN 'Utility' THEN 4
        WHEN 'Heavy Vehicle' THEN 72
        WHEN 'Car' THEN 1 END, vehicle_type)
    ELSE vehicle_type END AS vehicle_type)
FROM described
