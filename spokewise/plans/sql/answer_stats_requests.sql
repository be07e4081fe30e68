WITH requests AS (
    SELECT DISTINCT request_id, requested_at, system_id, bike_id,
           CASE WHEN regexp_full_match(hour_window, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                 AND isfinite(try_cast(hour_window AS DOUBLE))
                THEN try_cast(hour_window AS DOUBLE) ELSE 24 END AS window_hours
    FROM stats_requests
)
SELECT request_id, window_hours AS hour_window, sum(trip_km) AS total_distance,
       sum(trip_seconds) AS total_seconds, count(t.start_time) AS total_trip_count
FROM requests r
LEFT JOIN $measured_trips t
  ON t.end_time IS NOT NULL
 AND (epoch_us(r.requested_at) - epoch_us(t.start_time)) / 3600e6 < r.window_hours
 AND coalesce(r.system_id = t.system_id, true) AND coalesce(r.bike_id = t.bike_id, true)
GROUP BY ALL
