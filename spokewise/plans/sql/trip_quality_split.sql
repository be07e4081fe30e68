SELECT system_id, bike_id, start_time,
       CASE WHEN end_time IS NULL THEN 'open'
            WHEN NOT is_located THEN 'no_position'
            WHEN end_time <= start_time THEN 'not_forward'
            WHEN EXISTS (
                SELECT 1 FROM trips e
                WHERE e.system_id = t.system_id AND e.bike_id = t.bike_id
                  AND e.start_time < t.start_time AND e.end_time > t.start_time
            ) THEN 'overlap'
            WHEN trip_km < 0.05 THEN 'no_move'
            WHEN trip_km / (trip_seconds / 3600) > 45 THEN 'too_fast'
            ELSE 'ok' END AS verdict
FROM $measured_trips t
