SELECT system_id, bike_id, system_update_time AS closed_at, earlier.last_reported AS start_time,
       last_reported AS end_time, earlier.lat AS start_lat, earlier.lon AS start_lon,
       lat AS end_lat, lon AS end_lon, earlier.pricing_plan_id AS pricing_plan_id
FROM $sightings
WHERE NOT earlier.is_free OR earlier.seq < seq - 1
