SELECT system_id, t.pricing_plan_id, b.vehicle_type_id, count(*) AS trip_count,
       sum(trip_seconds) AS total_seconds, sum(trip_km) AS total_distance,
       count(*) / sum(count(*)) OVER (PARTITION BY system_id) AS trip_share
FROM $measured_trips t LEFT JOIN bikes b USING (system_id, bike_id)
WHERE end_time IS NOT NULL
GROUP BY system_id, t.pricing_plan_id, b.vehicle_type_id
