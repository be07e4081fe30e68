SELECT system_id, window_start, window_start + INTERVAL 24 HOUR AS window_end,
       count(*) AS total_trip_count, sum(trip_seconds) AS total_seconds,
       sum(trip_km) AS total_distance
FROM (
    SELECT *,
           time_bucket(INTERVAL 6 HOUR, start_time) - to_hours(unnest([0, 6, 12, 18]))
               AS window_start
    FROM $measured_trips
    WHERE end_time IS NOT NULL
)
GROUP BY ALL
