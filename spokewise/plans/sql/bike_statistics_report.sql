WITH totals AS (
    SELECT if(grouping(bike_id) = 1, 'global', 'bike') AS report_scope, system_id, bike_id,
           sum(trip_km) AS total_distance,
           sum(epoch_us(end_time) - epoch_us(start_time))::BIGINT AS micros,
           count(*) AS total_trip_count
    FROM $measured_trips
    WHERE end_time IS NOT NULL AND start_time > TIMESTAMP '2025-06-01'
    GROUP BY GROUPING SETS ((system_id, bike_id), ())
), in_days AS (
    SELECT *, floor(micros / 86400e6)::BIGINT AS day_count,
           make_timestamp(micros - day_count * 86400000000) AS clock
    FROM totals
)
SELECT report_scope, system_id, bike_id, total_distance, micros / 1e6 AS total_seconds,
       coalesce(
           CASE abs(day_count) WHEN 0 THEN '' WHEN 1 THEN day_count || ' day, '
                ELSE day_count || ' days, ' END
               || strftime(clock, '%-H:%M:%S')
               || if(micros % 1000000 = 0, '', strftime(clock, '.%f')),
           'None') AS total_time,
       total_trip_count,
       if(report_scope = 'global', 0, row_number() OVER by_distance) AS list_position
FROM in_days
WINDOW by_distance AS (
    PARTITION BY report_scope
    ORDER BY round(total_distance, 3) DESC NULLS FIRST, system_id, bike_id)
