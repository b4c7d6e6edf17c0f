-- Raw persons with the smallest repaired vehicle type of their (accident, vehicle) key.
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
)
SELECT p.*, v.vehicle_type
FROM person p
LEFT JOIN v ON p.accident_no = v.accident_no AND p.vehicle_id = v.vehicle_id
