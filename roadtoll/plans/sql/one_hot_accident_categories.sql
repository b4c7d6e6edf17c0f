-- One 0/1 column per accident type, road geometry and weekday name.
SELECT accident_no,
    CASE WHEN accident_type_desc = 'Collision with vehicle' THEN 1 ELSE 0 END AS type_1,
    CASE WHEN accident_type_desc = 'Struck Pedestrian' THEN 1 ELSE 0 END AS type_2,
    CASE WHEN accident_type_desc = 'Struck animal' THEN 1 ELSE 0 END AS type_3,
    CASE WHEN accident_type_desc = 'Collision with a fixed object' THEN 1 ELSE 0 END AS type_4,
    CASE WHEN accident_type_desc = 'collision with some other object' THEN 1 ELSE 0 END AS type_5,
    CASE WHEN accident_type_desc = 'Vehicle overturned (no collision)' THEN 1 ELSE 0 END AS type_6,
    CASE WHEN accident_type_desc = 'Fall from or in moving vehicle' THEN 1 ELSE 0 END AS type_7,
    CASE WHEN accident_type_desc = 'No collision and no object struck' THEN 1 ELSE 0 END AS type_8,
    CASE WHEN accident_type_desc = 'Other accident' THEN 1 ELSE 0 END AS type_9,
    CASE WHEN road_geometry_desc = 'Cross intersection' THEN 1 ELSE 0 END AS geom_1,
    CASE WHEN road_geometry_desc = 'T intersection' THEN 1 ELSE 0 END AS geom_2,
    CASE WHEN road_geometry_desc = 'Y intersection' THEN 1 ELSE 0 END AS geom_3,
    CASE WHEN road_geometry_desc = 'Multiple intersection' THEN 1 ELSE 0 END AS geom_4,
    CASE WHEN road_geometry_desc = 'Not at intersection' THEN 1 ELSE 0 END AS geom_5,
    CASE WHEN road_geometry_desc = 'Dead end' THEN 1 ELSE 0 END AS geom_6,
    CASE WHEN road_geometry_desc = 'Road closure' THEN 1 ELSE 0 END AS geom_7,
    CASE WHEN road_geometry_desc = 'Private property' THEN 1 ELSE 0 END AS geom_8,
    CASE WHEN road_geometry_desc = 'Unknown' THEN 1 ELSE 0 END AS geom_9,
    CASE WHEN day_week_desc = 'Sunday' THEN 1 ELSE 0 END AS day_sunday,
    CASE WHEN day_week_desc = 'Monday' THEN 1 ELSE 0 END AS day_monday,
    CASE WHEN day_week_desc = 'Tuesday' THEN 1 ELSE 0 END AS day_tuesday,
    CASE WHEN day_week_desc = 'Wednesday' THEN 1 ELSE 0 END AS day_wednesday,
    CASE WHEN day_week_desc = 'Thursday' THEN 1 ELSE 0 END AS day_thursday,
    CASE WHEN day_week_desc = 'Friday' THEN 1 ELSE 0 END AS day_friday,
    CASE WHEN day_week_desc = 'Saturday' THEN 1 ELSE 0 END AS day_saturday
FROM accident
