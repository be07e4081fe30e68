WITH counts AS (
    SELECT system_id, system_update_time, count(*) AS listed_count,
           count(*) FILTER (is_reserved) AS reserved_count,
           count(*) FILTER (is_disabled) AS disabled_count,
           count(*) FILTER (NOT is_reserved AND NOT is_disabled) AS available_count
    FROM current_free_bikes
    GROUP BY ALL
), changes AS (
    SELECT *,
           (SELECT count(DISTINCT bike_id) FROM current_free_bikes r
            WHERE r.system_id = c.system_id AND r.system_update_time <= c.system_update_time)
               AS known_count,
           (SELECT count(*) FROM $departures d
            WHERE d.system_id = c.system_id AND d.next_snapshot = c.system_update_time)
               AS vanished_count
    FROM counts c
)
SELECT *, coalesce(vanished_count > lag(listed_count) OVER in_order / 2, false) AS is_mass_dropout
FROM changes
WINDOW in_order AS (PARTITION BY system_id ORDER BY system_update_time)
