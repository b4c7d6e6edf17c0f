-- Enclosure class of each person from the repaired vehicle type, else the road-user description.
WITH v AS (
    SELECT accident_no, vehicle_id,
           min(CASE WHEN vehicle_type = 18 THEN coalesce(CASE
               CASE WHEN vehicle_type_desc = 'Not Applicable' THEN coalesce(CASE
                   CASE vehicle_body_style WHEN 'OF SHD' THEN 'OF/SHD' WHEN 'SEDAN' THEN 'SED' ELSE vehicle_body_style END
                   WHEN 'P MVR' THEN 'Prime Mover (No of Trailers Unknown)'
                   WHEN 'CONVRT' THEN 'Prime Mover (No of Trailers Unknown)'
                   WHEN 'WAGON' THEN 'Station Wagon'
                   WHEN 'S WAG' THEN 'Station Wagon'
                   WHEN 'TRAY' THEN 'Utility'
                   WHEN 'TIPPER' THEN 'Heavy Vehicle'
                   WHEN 'SKIP C' THEN 'Heavy Vehicle'
                   WHEN 'SED' THEN 'Car' END, vehicle_type_desc) ELSE vehicle_type_desc END
               WHEN 'Prime Mover (No of Trailers Unknown)' THEN 6
               WHEN 'Station Wagon' THEN 2
               WHEN 'Utility' THEN 4
               WHEN 'Heavy Vehicle' THEN 72
               WHEN 'Car' THEN 1 END, vehicle_type) ELSE vehicle_type END) AS vehicle_type
    FROM vehicle
    GROUP BY accident_no, vehicle_id
), p AS (
    SELECT accident_no, person_id,
           CASE WHEN vehicle_id IN ('Unknown', 'Not Known', 'N/A', 'NK') THEN NULL ELSE vehicle_id END AS vehicle_id,
           CASE WHEN road_user_type_desc IN ('Unknown', 'Not Known', 'N/A', 'NK') THEN NULL ELSE road_user_type_desc END
               AS road_user_type_desc
    FROM person
)
SELECT p.accident_no, p.person_id, p.vehicle_id, v.vehicle_type, p.road_user_type_desc,
       CASE WHEN v.vehicle_type IN (1, 2, 3, 4, 5, 6, 7, 8, 9, 15, 16, 19, 27, 60, 61, 62, 63, 71, 72) THEN 1
            WHEN v.vehicle_type IN (10, 11, 12, 13, 14, 20) THEN 0
            WHEN p.road_user_type_desc = 'Passengers' THEN 1
            WHEN p.road_user_type_desc IN ('Bicyclists', 'E-scooter Rider', 'Pedestrians', 'Motorcyclists',
                                           'Pillion Passengers') THEN 0
       END AS in_metal_box
FROM p
LEFT JOIN v ON p.accident_no = v.accident_no AND p.vehicle_id = v.vehicle_id
