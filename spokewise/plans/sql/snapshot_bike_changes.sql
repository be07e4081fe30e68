WITH sightings AS $sightings
SELECT system_update_time, system_id, bike_id,
       if(earlier IS NULL, 'new', 'returned') AS change_kind, lat, lon, last_reported
FROM sightings
WHERE seq > 0 AND (earlier IS NULL OR NOT earlier.is_free OR earlier.seq < seq - 1)
UNION ALL
SELECT *
FROM (
    SELECT later.system_update_time, seen.system_id, bike_id, 'vanished', lat, lon, last_reported
    FROM sightings seen
    JOIN $snapshots later ON later.system_id = seen.system_id AND later.seq = seen.seq + 1
    WHERE seen.is_free
)
ANTI JOIN current_free_bikes USING (system_update_time, system_id, bike_id)
