-- The closed trips with two real positions, and the map cells of both.
SELECT *,
       floor(100 * start_lat::DOUBLE)::BIGINT AS from_y,
       floor(100 * start_lon::DOUBLE)::BIGINT AS from_x,
       floor(100 * end_lat::DOUBLE)::BIGINT AS to_y,
       floor(100 * end_lon::DOUBLE)::BIGINT AS to_x
FROM $measured_trips
WHERE is_located
