WITH numbered AS (
    SELECT *,
           row_number() OVER (PARTITION BY system_id, bike_id ORDER BY system_update_time)
               - row_number() OVER (
                   PARTITION BY system_id, bike_id, pricing_plan_id ORDER BY system_update_time)
               AS run
    FROM current_free_bikes
), runs AS (
    SELECT system_id, bike_id, pricing_plan_id, run, min(system_update_time) AS valid_from,
           count(*) AS row_count
    FROM numbered
    GROUP BY ALL
)
SELECT system_id, bike_id, valid_from, lead(valid_from) OVER in_order AS valid_to, pricing_plan_id,
       lag(pricing_plan_id) OVER in_order AS previous_plan_id, row_count
FROM runs
WINDOW in_order AS (PARTITION BY system_id, bike_id ORDER BY valid_from)
