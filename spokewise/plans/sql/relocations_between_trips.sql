SELECT later.system_id, later.bike_id, later.start_time, earlier.end_time AS parked_at,
       1000 * km(earlier.end_lat, earlier.end_lon, later.start_lat, later.start_lon) AS moved_meters
FROM trips later
ASOF JOIN trips earlier
  ON earlier.system_id = later.system_id AND earlier.bike_id = later.bike_id
 AND earlier.start_time < later.start_time
WHERE parked_at IS NOT NULL AND moved_meters > 200
  AND NOT (earlier.end_lat = 0 AND earlier.end_lon = 0)
  AND NOT (later.start_lat = 0 AND later.start_lon = 0)
