-- The trips with their lengths in space and time.
SELECT *,
       km(start_lat, start_lon, end_lat, end_lon) AS trip_km,
       (epoch_us(end_time) - epoch_us(start_time)) / 1e6 AS trip_seconds,
       end_time IS NOT NULL AND end_lat IS NOT NULL AND end_lon IS NOT NULL
           AND NOT (start_lat = 0 AND start_lon = 0)
           AND NOT (end_lat = 0 AND end_lon = 0) AS is_located
FROM trips
