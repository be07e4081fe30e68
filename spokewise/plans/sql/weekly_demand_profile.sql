WITH spans AS (
    SELECT system_id,
           generate_series(min(start_time)::DATE, max(start_time)::DATE, INTERVAL 1 DAY) AS dates
    FROM trips
    GROUP BY system_id
), slots AS (
    SELECT system_id, (slot // 24 + 1)::INTEGER AS iso_weekday, (slot % 24)::INTEGER AS hour_of_day,
           len([d FOR d IN dates IF isodow(d) = slot // 24 + 1]) AS day_count
    FROM (SELECT *, unnest(range(168)) AS slot FROM spans)
)
SELECT s.system_id, iso_weekday, hour_of_day, count(t.start_time) AS trip_count, day_count,
       count(t.start_time) / nullif(day_count, 0) AS mean_trips
FROM slots s
LEFT JOIN trips t
  ON t.system_id = s.system_id
 AND isodow(t.start_time) = iso_weekday AND hour(t.start_time) = hour_of_day
GROUP BY s.system_id, iso_weekday, hour_of_day, day_count
