SELECT system_id, bike_id, min(system_update_time) AS first_seen,
       max(system_update_time) AS last_seen, count(*) AS snapshot_count,
       min(last_reported) AS free_state_start, first(station_id ORDER BY seq) AS station_id,
       bool_or(next_snapshot IS NULL) AS is_ongoing
FROM (
    SELECT *, seq - row_number() OVER (PARTITION BY system_id, bike_id ORDER BY seq) AS spell
    FROM $listings
)
GROUP BY system_id, bike_id, spell
