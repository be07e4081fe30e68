SELECT system_id, bike_id, lat, lon, vehicle_type_id, current_range_meters, distance,
       free_state_start, row_number() OVER (ORDER BY distance, system_id, bike_id) AS list_position
FROM (SELECT *, 1000 * km(48.731243, 2.171251, lat, lon) AS distance FROM $rentable_bikes)
WHERE free_state_start > TIMESTAMP '2025-06-01' AND distance < 500000
