WITH keys AS (
    SELECT system_update_time, system_id, bike_id, count(*) AS row_count,
           count(DISTINCT load_id) AS load_count,
           count(DISTINCT [lat, lon, is_reserved, is_disabled, vehicle_type_id, last_reported,
                           current_range_meters, station_id, pricing_plan_id, rental_uri_android,
                           rental_uri_ios]) AS version_count
    FROM $delivered_rows
    WHERE bike_id IS NOT NULL
    GROUP BY ALL
)
SELECT keys.*, staged.lat IS NOT NULL AS already_staged
FROM keys LEFT JOIN current_free_bikes staged USING (system_update_time, system_id, bike_id)
WHERE row_count > 1 OR already_staged
