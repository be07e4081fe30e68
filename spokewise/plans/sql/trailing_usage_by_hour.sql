SELECT system_id, as_of, count(*) AS total_trip_count, count(DISTINCT bike_id) AS bike_count,
       sum(trip_seconds) AS total_seconds, sum(trip_km) AS total_distance
FROM (
    SELECT *, date_trunc('hour', start_time) + to_hours(unnest(range(26))) AS as_of
    FROM $measured_trips
)
WHERE end_time <= as_of AND start_time <= as_of AND start_time > as_of - INTERVAL 24 HOUR
GROUP BY ALL
