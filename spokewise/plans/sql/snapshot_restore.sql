SELECT t.system_update_time, system_id, bike_id, lat, lon, is_reserved, is_disabled,
    vehicle_type_id,
    CASE WHEN t.system_update_time = last_seen THEN last_reported ELSE t.system_update_time END
        AS last_reported,
    current_range_meters, station_id, pricing_plan_id, rental_uri_android, rental_uri_ios
FROM archive_stretches JOIN archive_times t USING (system_id)
WHERE t.system_update_time BETWEEN first_seen AND last_seen
QUALIFY row_number() OVER (
    PARTITION BY system_id, bike_id, t.system_update_time ORDER BY first_seen DESC
) = 1
