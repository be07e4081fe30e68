SELECT d.system_id, d.bike_id, d.system_update_time AS last_seen,
       min(later.system_update_time) AS alert_at, d.lat, d.lon
FROM $departures d
JOIN $snapshots later
  ON later.system_id = d.system_id
 AND later.system_update_time >= d.system_update_time + INTERVAL 3 HOUR
WHERE d.back_at IS NULL OR later.system_update_time < d.back_at
GROUP BY ALL
