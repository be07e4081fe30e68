SELECT s.request_id,
       (row_number() OVER (PARTITION BY request_id ORDER BY distance, system_id, bike_id))::INTEGER
           AS list_position,
       system_id, bike_id, distance
FROM $typed_searches s, LATERAL (
    SELECT b.system_id, b.bike_id, 1000 * km(s.lat, s.lon, b.lat, b.lon) AS distance
    FROM $rentable_bikes b
    ORDER BY distance, b.system_id, b.bike_id
    LIMIT 3
)
