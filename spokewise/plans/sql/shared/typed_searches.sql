-- One row per search, with defaults in place of the parameters that do not convert.
SELECT request_id, requested_at,
       coalesce(numbers[1] % 360, 48.731243) AS lat,
       coalesce(numbers[2] % 360, 2.171251) AS lon,
       coalesce(numbers[3], 1440) AS free_since,
       coalesce(CASE WHEN regexp_full_match(max_distance, ' *[+-]?\d+ *')
                     THEN try_cast(max_distance AS INTEGER) END, 500000) AS max_distance
FROM (
    SELECT DISTINCT *,
           [CASE WHEN regexp_full_match(t, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                  AND isfinite(try_cast(t AS DOUBLE)) THEN try_cast(t AS DOUBLE) END
            FOR t IN [lat, lon, free_since]] AS numbers
    FROM bike_searches
)
