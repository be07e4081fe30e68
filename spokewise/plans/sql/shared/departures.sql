-- The rows whose bike is missing from the next snapshot, with the row in which it is back.
SELECT gone.*, back.system_update_time AS back_at, back.lat AS back_lat, back.lon AS back_lon,
       gone.current_range_meters::BIGINT - back.current_range_meters AS range_drop
FROM $listings gone
ASOF LEFT JOIN current_free_bikes back
  ON back.system_id = gone.system_id AND back.bike_id = gone.bike_id
 AND back.system_update_time > gone.system_update_time
WHERE gone.next_snapshot IS NOT NULL AND back.system_update_time IS DISTINCT FROM gone.next_snapshot
