WITH stocks AS (
    SELECT system_id, station_id, system_update_time,
           count(*) FILTER (NOT is_reserved AND NOT is_disabled) AS stock
    FROM (
        SELECT DISTINCT system_id, station_id FROM current_free_bikes WHERE station_id IS NOT NULL
    )
    JOIN $snapshots USING (system_id)
    LEFT JOIN current_free_bikes USING (system_id, station_id, system_update_time)
    GROUP BY ALL
)
SELECT system_id, station_id, date_trunc('hour', system_update_time) AS hour_start,
       count(*) AS snapshot_count, avg(stock) AS mean_stock, max(stock) AS max_stock,
       count(*) FILTER (stock = 0) AS empty_snapshots
FROM stocks
GROUP BY ALL
