WITH totals AS (
    SELECT system_id, bike_id, sum(trip_km) AS total_distance, count(*) AS total_trip_count
    FROM $measured_trips
    WHERE end_time IS NOT NULL AND start_time > TIMESTAMP '2025-05-26'
    GROUP BY ALL
    HAVING total_distance IS NOT NULL
)
SELECT system_id,
       (row_number() OVER (PARTITION BY system_id ORDER BY round(total_distance, 3) DESC, bike_id)
       )::INTEGER AS list_position,
       bike_id, total_distance, total_trip_count,
       total_distance / nullif(sum(total_distance) OVER (PARTITION BY system_id), 0)
           AS distance_share
FROM totals
QUALIFY list_position <= 10
