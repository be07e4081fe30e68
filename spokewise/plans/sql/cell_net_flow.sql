WITH trip_ends AS (
    SELECT system_id, start_time AS instant, start_lat AS lat, start_lon AS lon, false AS arrives
    FROM trips
    UNION ALL
    SELECT system_id, end_time, end_lat, end_lon, true
    FROM trips
    WHERE end_time IS NOT NULL AND end_lat IS NOT NULL AND end_lon IS NOT NULL
), hourly AS (
    SELECT system_id, floor(100 * lat::DOUBLE)::BIGINT AS cell_y,
           floor(100 * lon::DOUBLE)::BIGINT AS cell_x, hour(instant)::INTEGER AS hour_of_day,
           count(*) FILTER (NOT arrives) AS departures, count(*) FILTER (arrives) AS arrivals
    FROM trip_ends
    WHERE NOT (lat = 0 AND lon = 0)
    GROUP BY ALL
)
SELECT *, arrivals - departures AS net_flow,
       (sum(arrivals - departures) OVER day_so_far)::BIGINT AS running_net
FROM hourly
WINDOW day_so_far AS (PARTITION BY system_id, cell_y, cell_x ORDER BY hour_of_day)
