SELECT d.system_id, d.station_id AS from_station_id, back.station_id AS to_station_id,
       count(*) AS move_count,
       avg(epoch_us(d.back_at) - epoch_us(d.system_update_time)) / 1e6 AS mean_away_seconds
FROM $departures d
JOIN current_free_bikes back
  ON back.system_id = d.system_id AND back.bike_id = d.bike_id
 AND back.system_update_time = d.back_at
GROUP BY ALL
