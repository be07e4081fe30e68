WITH last_missed AS (
    SELECT system_id, bike_id, max(system_update_time) AS missed_at
    FROM (SELECT DISTINCT system_id, bike_id FROM current_free_bikes)
    JOIN $snapshots USING (system_id)
    ANTI JOIN current_free_bikes USING (system_id, bike_id, system_update_time)
    GROUP BY ALL
)
SELECT * EXCLUDE (system_update_time, seq, previous_snapshot, next_snapshot, missed_at),
       next_snapshot IS NULL AS is_free,
       min(last_reported) FILTER (missed_at IS NULL OR system_update_time > missed_at)
           OVER bike AS free_state_start
FROM $listings LEFT JOIN last_missed USING (system_id, bike_id)
WINDOW bike AS (PARTITION BY system_id, bike_id)
QUALIFY seq = max(seq) OVER bike
