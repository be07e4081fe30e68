WITH per_bike AS (
    SELECT system_id, bike_id, count(*) FILTER (end_time IS NULL) AS open_trips,
           arg_max(end_time IS NULL, start_time) AS latest_is_open
    FROM trips
    GROUP BY ALL
), checked AS (
    SELECT system_id, bike_id,
           unnest([
               if(is_free IS NULL, 'no_bike_row', NULL),
               if(NOT is_free AND latest_is_open IS NOT TRUE, 'away_without_open_trip', NULL),
               if(is_free AND latest_is_open, 'free_with_open_trip', NULL),
               if(open_trips > latest_is_open::INTEGER, 'older_trip_open', NULL),
               if(is_free != (free_state_start IS NOT NULL), 'free_start_mismatch', NULL)
           ]) AS issue,
           coalesce(open_trips, 0) AS open_trip_count
    FROM bikes FULL JOIN per_bike USING (system_id, bike_id)
)
SELECT * FROM checked WHERE issue IS NOT NULL
