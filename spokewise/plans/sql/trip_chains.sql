WITH used AS (
    SELECT * FROM $measured_trips WHERE end_time >= start_time
), openers AS (
    SELECT system_id, bike_id, start_time AS chain_start
    FROM used t
    WHERE NOT EXISTS (
        SELECT 1 FROM used e
        WHERE e.system_id = t.system_id AND e.bike_id = t.bike_id AND e.start_time < t.start_time
          AND t.start_time <= e.end_time + INTERVAL 900 SECOND
    )
)
SELECT t.system_id, t.bike_id, chain_start, max(end_time) AS chain_end, count(*) AS trip_count,
       sum(trip_km) AS total_distance
FROM used t
ASOF JOIN openers o
  ON o.system_id = t.system_id AND o.bike_id = t.bike_id AND o.chain_start <= t.start_time
GROUP BY ALL
