SELECT system_id, date_trunc('hour', system_update_time) AS hour_start,
       count(DISTINCT system_update_time) AS snapshot_count, count(DISTINCT bike_id) AS bike_count,
       count(*) FILTER (NOT is_reserved AND NOT is_disabled) / snapshot_count AS mean_available,
       avg(current_range_meters) FILTER (current_range_meters > 0) AS mean_range_meters
FROM current_free_bikes
GROUP BY system_id, hour_start
