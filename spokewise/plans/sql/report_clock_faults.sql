SELECT system_id, bike_id, count(*) AS row_count,
       count(*) FILTER (lag_seconds < 0) AS future_rows,
       count(*) FILTER (lag_seconds > 3600) AS stale_rows,
       count(*) FILTER (last_reported < reported_before) AS backward_rows,
       max(lag_seconds) AS max_lag_seconds
FROM (
    SELECT *, (epoch_us(system_update_time) - epoch_us(last_reported)) / 1e6 AS lag_seconds,
           lag(last_reported) OVER (PARTITION BY system_id, bike_id ORDER BY system_update_time)
               AS reported_before
    FROM current_free_bikes
)
GROUP BY ALL
HAVING future_rows + stale_rows + backward_rows > 0
