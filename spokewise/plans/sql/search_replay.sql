WITH searches AS $typed_searches, matches AS (
    SELECT s.request_id, 1000 * km(s.lat, s.lon, r.lat, r.lon) AS distance
    FROM searches s
    JOIN $listings r
      ON r.system_update_time <= s.requested_at
     AND s.requested_at < coalesce(r.next_snapshot, TIMESTAMP 'infinity')
    WHERE NOT r.is_reserved AND NOT r.is_disabled AND distance < s.max_distance
)
SELECT request_id, count(distance) AS match_count, min(distance) AS nearest_meters
FROM searches LEFT JOIN matches USING (request_id)
GROUP BY request_id
