SELECT *,
       row_number() OVER (PARTITION BY request_id ORDER BY distance, system_id, bike_id)
           AS list_position
FROM (
    SELECT s.request_id, b.system_id, b.bike_id, b.lat, b.lon, b.vehicle_type_id,
           b.current_range_meters, 1000 * km(s.lat, s.lon, b.lat, b.lon) AS distance,
           b.free_state_start
    FROM $typed_searches s
    JOIN $rentable_bikes b
      ON (epoch_us(s.requested_at) - epoch_us(b.free_state_start)) / 60e6 < s.free_since
    WHERE distance < s.max_distance
)
