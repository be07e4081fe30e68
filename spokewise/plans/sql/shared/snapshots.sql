-- Each system's snapshots, with their neighbours in time.
SELECT *,
       row_number() OVER in_order AS seq,
       lag(system_update_time) OVER in_order AS previous_snapshot,
       lead(system_update_time) OVER in_order AS next_snapshot
FROM (SELECT DISTINCT system_id, system_update_time FROM current_free_bikes)
WINDOW in_order AS (PARTITION BY system_id ORDER BY system_update_time)
