SELECT ['system_date', 'system', 'date', 'all'][grouping(system_id, trip_date) + 1] AS report_scope,
       system_id, trip_date, count(*) AS trip_count,
       count(DISTINCT (system_id, bike_id)) AS bike_count,
       sum(trip_seconds) AS total_seconds, sum(trip_km) AS total_distance
FROM (SELECT *, start_time::DATE AS trip_date FROM $measured_trips WHERE end_time IS NOT NULL)
GROUP BY CUBE (system_id, trip_date)
