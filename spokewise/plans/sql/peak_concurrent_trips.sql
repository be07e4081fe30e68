WITH forward AS (
    SELECT * FROM trips WHERE end_time > start_time
), instants AS (
    SELECT system_id, start_time AS instant FROM forward
    UNION
    SELECT system_id, unnest(generate_series(start_time::DATE, end_time::DATE, INTERVAL 1 DAY))
    FROM forward
), readings AS (
    SELECT i.system_id, instant::DATE AS trip_date, count(*) AS peak_trips, instant AS peak_at
    FROM instants i
    JOIN forward t ON t.system_id = i.system_id AND t.start_time <= instant AND instant < t.end_time
    GROUP BY ALL
)
SELECT *
FROM readings
QUALIFY row_number() OVER (PARTITION BY system_id, trip_date ORDER BY peak_trips DESC, peak_at) = 1
