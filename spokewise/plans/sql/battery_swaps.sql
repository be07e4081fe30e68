WITH steps AS (
    SELECT *, lag(current_range_meters) OVER in_order AS range_before,
           lag(seq) OVER in_order < seq - 1 AS while_away,
           max(if(current_range_meters >= 5000, seq, 0))
               OVER (in_order ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS last_charged
    FROM $listings
    WINDOW in_order AS (PARTITION BY system_id, bike_id ORDER BY seq)
)
SELECT swap.system_id, swap.bike_id, swap.system_update_time AS detected_at, swap.range_before,
       swap.current_range_meters AS range_after, swap.while_away,
       min(low.system_update_time) AS low_since
FROM steps swap
LEFT JOIN steps low
  ON low.system_id = swap.system_id AND low.bike_id = swap.bike_id
 AND low.seq > swap.last_charged AND low.seq < swap.seq
WHERE swap.current_range_meters::BIGINT - swap.range_before >= 10000
GROUP BY ALL
