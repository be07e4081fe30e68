SELECT *, end_time IS NULL AS is_open, count(*) OVER bike AS trip_count
FROM trips
WINDOW bike AS (PARTITION BY system_id, bike_id)
QUALIFY start_time = max(start_time) OVER bike
