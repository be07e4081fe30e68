WITH placed AS (
    SELECT * FROM $rentable_bikes WHERE NOT (lat = 0 AND lon = 0)
), pairs AS (
    SELECT a.system_id, a.bike_id, 1000 * km(a.lat, a.lon, b.lat, b.lon) AS distance
    FROM placed a JOIN placed b ON a.system_id != b.system_id OR a.bike_id != b.bike_id
    WHERE distance < 250
)
SELECT system_id, bike_id, count(distance) AS neighbour_count, min(distance) AS nearest_meters
FROM placed LEFT JOIN pairs USING (system_id, bike_id)
GROUP BY ALL
