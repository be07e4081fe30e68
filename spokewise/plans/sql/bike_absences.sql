SELECT d.system_id, d.bike_id, d.system_update_time AS last_seen, d.next_snapshot AS missing_from,
       d.back_at, count(*) AS missed_snapshots,
       1000 * km(d.lat, d.lon, d.back_lat, d.back_lon) AS moved_meters, d.range_drop
FROM $departures d
JOIN $snapshots missed
  ON missed.system_id = d.system_id AND missed.system_update_time > d.system_update_time
WHERE d.back_at IS NULL OR missed.system_update_time < d.back_at
GROUP BY ALL
