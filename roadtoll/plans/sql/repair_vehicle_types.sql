-- Raw body style / type / description combinations changed by the repair, with counts.
WITH raw AS (
    SELECT vehicle_body_style AS b0, vehicle_type AS t0, vehicle_type_desc AS d0 FROM vehicle
), recoded AS (
    SELECT *, CASE b0 WHEN 'OF SHD' THEN 'OF/SHD' WHEN 'SEDAN' THEN 'SED' ELSE b0 END AS b1 FROM raw
), described AS (
    SELECT *, CASE WHEN d0 = 'Not Applicable' THEN coalesce(CASE b1
        WHEN 'P MVR' THEN 'Prime Mover (No of Trailers Unknown)'
        WHEN 'CONVRT' THEN 'Prime Mover (No of Trailers Unknown)'
        WHEN 'WAGON' THEN 'Station Wagon'
        WHEN 'S WAG' THEN 'Station Wagon'
        WHEN 'TRAY' THEN 'Utility'
        WHEN 'TIPPER' THEN 'Heavy Vehicle'
        WHEN 'SKIP C' THEN 'Heavy Vehicle'
        WHEN 'SED' THEN 'Car' END, d0) ELSE d0 END AS d1
    FROM recoded
), typed AS (
    SELECT *, CASE WHEN t0 = 18 THEN coalesce(CASE d1
        WHEN 'Prime Mover (No of Trailers Unknown)' THEN 6
        WHEN 'Station Wagon' THEN 2
        WHEN 'Utility' THEN 4
        WHEN 'Heavy Vehicle' THEN 72
        WHEN 'Car' THEN 1 END, t0) ELSE t0 END AS t1
    FROM described
)
SELECT b0 AS vehicle_body_style, t0 AS vehicle_type, d0 AS vehicle_type_desc,
       b1 AS body_style_after, t1 AS type_after, d1 AS desc_after, count(*) AS vehicles
FROM typed
WHERE b0 IS DISTINCT FROM b1 OR t0 IS DISTINCT FROM t1 OR d0 IS DISTINCT FROM d1
GROUP BY ALL
