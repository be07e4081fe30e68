SELECT system_id, from_y, from_x, to_y, to_x, count(*) AS trip_count,
       count(DISTINCT bike_id) AS bike_count, avg(trip_seconds) AS mean_seconds,
       count(*) / sum(count(*)) OVER (PARTITION BY system_id, from_y, from_x) AS origin_share
FROM $routed_trips
GROUP BY system_id, from_y, from_x, to_y, to_x
