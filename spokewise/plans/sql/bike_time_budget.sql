WITH states AS (
    SELECT system_id, bike_id,
           CASE WHEN is_disabled IS NULL THEN 'away' WHEN is_disabled THEN 'disabled'
                WHEN is_reserved THEN 'reserved' ELSE 'available' END AS state,
           coalesce(epoch_us(next_snapshot) - epoch_us(system_update_time), 0) / 1e6 AS lasts
    FROM (
        SELECT system_id, bike_id, min(system_update_time) AS first_seen
        FROM current_free_bikes
        GROUP BY ALL
    )
    JOIN $snapshots USING (system_id)
    LEFT JOIN current_free_bikes USING (system_id, bike_id, system_update_time)
    WHERE system_update_time >= first_seen
)
SELECT system_id, bike_id,
       sum(if(state = 'available', lasts, 0)) AS available_seconds,
       sum(if(state = 'reserved', lasts, 0)) AS reserved_seconds,
       sum(if(state = 'disabled', lasts, 0)) AS disabled_seconds,
       sum(if(state = 'away', lasts, 0)) AS away_seconds
FROM states
GROUP BY ALL
