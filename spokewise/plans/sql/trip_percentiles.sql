SELECT system_id, count(*) AS trip_count,
       quantile_cont(trip_seconds, 0.5) AS seconds_p50,
       quantile_cont(trip_seconds, 0.9) AS seconds_p90,
       quantile_cont(trip_seconds, 0.99) AS seconds_p99,
       quantile_cont(trip_km, 0.5) AS km_p50,
       quantile_cont(trip_km, 0.9) AS km_p90,
       quantile_cont(trip_km, 0.99) AS km_p99
FROM $measured_trips
WHERE end_time > start_time
GROUP BY system_id
