SELECT system_id, bike_id, system_update_time AS alert_at, current_range_meters,
       lag(current_range_meters) OVER (PARTITION BY system_id, bike_id ORDER BY system_update_time)
           AS previous_range,
       lat, lon
FROM current_free_bikes
QUALIFY current_range_meters BETWEEN 1 AND 4999
    AND NOT coalesce(previous_range BETWEEN 1 AND 4999, false)
