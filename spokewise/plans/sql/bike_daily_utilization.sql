WITH pieces AS (
    SELECT system_id, bike_id, midnight::DATE AS trip_date,
           greatest(start_time, midnight) AS begins,
           least(end_time, midnight + INTERVAL 1 DAY) AS ends
    FROM (
        SELECT *,
               unnest(generate_series(start_time::DATE, end_time::DATE, INTERVAL 1 DAY)) AS midnight
        FROM trips
        WHERE end_time > start_time
    )
    WHERE begins < ends
), stretches AS (
    SELECT *, sum(step) OVER in_order AS under_way,
           epoch_us(lead(instant) OVER in_order) - epoch_us(instant) AS micros
    FROM (SELECT *, unnest([begins, ends]) AS instant, unnest([1, -1]) AS step FROM pieces)
    WINDOW in_order AS (PARTITION BY system_id, bike_id, trip_date ORDER BY instant)
)
SELECT system_id, bike_id, trip_date, sum(micros) FILTER (under_way > 0) / 1e6 AS rented_seconds,
       rented_seconds / 86400 AS utilization, count(*) FILTER (step = 1) AS trip_count
FROM stretches
GROUP BY system_id, bike_id, trip_date
