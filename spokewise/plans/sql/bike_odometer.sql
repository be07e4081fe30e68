WITH running AS (
    SELECT system_id, bike_id, start_time, row_number() OVER in_order AS trip_number,
           sum(if(is_located, trip_km, 0)) OVER in_order AS odometer_km
    FROM $measured_trips
    WHERE end_time IS NOT NULL
    WINDOW in_order AS (PARTITION BY system_id, bike_id ORDER BY start_time)
)
SELECT *, floor(odometer_km / 50) > floor(lag(odometer_km, 1, 0) OVER in_order / 50) AS service_due
FROM running
WINDOW in_order AS (PARTITION BY system_id, bike_id ORDER BY start_time)
