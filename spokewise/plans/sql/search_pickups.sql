WITH searches AS $typed_searches, matches AS (
    SELECT s.request_id, d.next_snapshot AS picked_at
    FROM searches s
    JOIN $departures d
      ON d.next_snapshot > s.requested_at AND d.next_snapshot <= s.requested_at + INTERVAL 30 MINUTE
    WHERE 1000 * km(s.lat, s.lon, d.lat, d.lon) < 300
)
SELECT request_id, count(picked_at) AS pickup_count, min(picked_at) AS first_pickup_at
FROM searches LEFT JOIN matches USING (request_id)
GROUP BY request_id
