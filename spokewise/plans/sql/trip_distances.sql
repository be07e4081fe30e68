SELECT system_id, bike_id, start_time, trip_km / 1.609344 AS miles, trip_km AS km,
       miles * 0.8684 AS nautical_miles, trip_seconds AS duration_seconds
FROM $measured_trips
