SELECT *
FROM current_free_bikes
WHERE system_update_time <= TIMESTAMP '2025-06-02 08:30:00'
QUALIFY system_update_time = max(system_update_time) OVER (PARTITION BY system_id)
