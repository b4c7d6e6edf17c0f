-- Vehicle keys with two or more rows: rows, distinct rows and sorted distinct types.
SELECT accident_no, vehicle_id, count(*) AS rows,
       count(DISTINCT vehicle::VARCHAR) AS distinct_rows,
       list_sort(list_distinct(list(vehicle_type))) AS vehicle_types
FROM vehicle
GROUP BY accident_no, vehicle_id
HAVING count(*) >= 2
