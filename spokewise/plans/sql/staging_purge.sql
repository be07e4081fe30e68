SELECT system_id,
       count(DISTINCT system_update_time) FILTER (NOT stays) AS purged_snapshots,
       count(*) FILTER (NOT stays) AS purged_rows,
       count(DISTINCT system_update_time) FILTER (stays) AS pending_snapshots,
       count(*) FILTER (stays) AS pending_rows,
       min(system_update_time) FILTER (stays) AS next_snapshot
FROM (
    SELECT *, system_update_time > TIMESTAMP '2025-06-02 12:00:00' AS stays FROM current_free_bikes
)
GROUP BY system_id
