-- The staged rows with the columns of their snapshots.
SELECT * FROM current_free_bikes JOIN $snapshots USING (system_id, system_update_time)
