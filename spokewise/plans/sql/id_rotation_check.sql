WITH new_ids AS (
    SELECT system_id, bike_id FROM current_free_bikes
    EXCEPT SELECT system_id, bike_id FROM $listings WHERE seq = 1
    EXCEPT SELECT system_id, bike_id FROM bikes
), counts AS (
    SELECT s.system_id, count(d.bike_id) AS departure_count, count(d.back_at) AS return_count,
           (SELECT count(*) FROM new_ids n WHERE n.system_id = s.system_id) AS new_id_count
    FROM (SELECT DISTINCT system_id FROM current_free_bikes) s
    LEFT JOIN $departures d USING (system_id)
    GROUP BY s.system_id
)
SELECT *, return_count / nullif(departure_count, 0) AS return_share,
       new_id_count > return_count AS seems_to_rotate
FROM counts
