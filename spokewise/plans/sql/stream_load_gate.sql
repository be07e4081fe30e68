WITH deliveries AS (
    SELECT system_id, received_at, load_id, system_update_time, count(*) AS row_count
    FROM $delivered_rows
    GROUP BY ALL
)
SELECT system_id, received_at, load_id, system_update_time,
       CASE WHEN system_update_time = max(system_update_time) OVER earlier THEN 'repeat'
            WHEN system_update_time < max(system_update_time) OVER earlier THEN 'late'
            ELSE 'new' END AS decision,
       row_count, (epoch_us(received_at) - epoch_us(system_update_time)) / 1e6 AS lag_seconds
FROM deliveries
WINDOW earlier AS (
    PARTITION BY system_id ORDER BY received_at, load_id, system_update_time
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
