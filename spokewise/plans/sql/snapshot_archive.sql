WITH numbered AS (
    SELECT *,
           seq - row_number() OVER (
               PARTITION BY system_id, bike_id, lat, lon, is_reserved, is_disabled, vehicle_type_id,
                   current_range_meters, station_id, pricing_plan_id, rental_uri_android,
                   rental_uri_ios
               ORDER BY seq) AS stretch
    FROM $listings
), stretches AS (
    SELECT system_id, bike_id, min(system_update_time) AS first_seen,
           max(system_update_time) AS last_seen, count(*) AS snapshot_count, lat, lon, is_reserved,
           is_disabled, vehicle_type_id, arg_max(last_reported, seq) AS last_reported,
           current_range_meters, station_id, pricing_plan_id, rental_uri_android, rental_uri_ios,
           stretch
    FROM numbered
    GROUP BY ALL
)
SELECT * EXCLUDE (stretch) FROM stretches
