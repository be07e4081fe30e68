WITH aged AS (
    SELECT *,
           (epoch_us(TIMESTAMP '2025-06-02') - epoch_us(last_reported)) / 3600e6 AS silent_hours,
           (epoch_us(TIMESTAMP '2025-06-02') - epoch_us(free_state_start)) / 3600e6 AS free_hours
    FROM bikes
), checked AS (
    SELECT *,
           unnest([
               if(NOT is_free AND silent_hours > 24, 'missing', NULL),
               if(is_free AND free_hours > 72, 'idle', NULL),
               if(is_free AND is_disabled, 'disabled', NULL),
               if(is_free AND current_range_meters BETWEEN 1 AND 4999, 'low_range', NULL)
           ]) AS reason
    FROM aged
)
SELECT system_id, bike_id, reason, lat, lon,
       if(reason = 'missing', silent_hours, free_hours) AS waiting_hours
FROM checked
WHERE reason IS NOT NULL
