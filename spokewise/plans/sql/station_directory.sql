WITH parked AS (
    SELECT *, count(*) OVER (PARTITION BY system_id, station_id, system_update_time) AS bikes,
           if(lat = 0 AND lon = 0, NULL, radians(lat::DOUBLE)) AS north,
           radians(lon::DOUBLE) AS east
    FROM current_free_bikes
    WHERE station_id IS NOT NULL
), stations AS (
    SELECT system_id, station_id, max(bikes) AS max_bikes,
           min(system_update_time) AS first_seen, max(system_update_time) AS last_seen,
           avg(cos(north) * cos(east)) AS x, avg(cos(north) * sin(east)) AS y, avg(sin(north)) AS z
    FROM parked
    GROUP BY ALL
)
SELECT system_id, station_id, degrees(atan2(z, sqrt(x * x + y * y))) AS lat,
       degrees(atan2(y, x)) AS lon, max_bikes, first_seen, last_seen
FROM stations
