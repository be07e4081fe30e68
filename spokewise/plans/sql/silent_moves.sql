SELECT a.system_id, a.bike_id, a.system_update_time AS from_time, b.system_update_time AS to_time,
       1000 * km(a.lat, a.lon, b.lat, b.lon) AS moved_meters,
       a.station_id AS from_station_id, b.station_id AS to_station_id
FROM $listings a
JOIN current_free_bikes b
  ON b.system_id = a.system_id AND b.bike_id = a.bike_id AND b.system_update_time = a.next_snapshot
WHERE moved_meters > 200 AND NOT (a.lat = 0 AND a.lon = 0) AND NOT (b.lat = 0 AND b.lon = 0)
