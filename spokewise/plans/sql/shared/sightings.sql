-- The stored row (seq 0) and the staged rows of each bike, each with the one before it.
SELECT *,
       lag({'seq': seq, 'is_free': is_free, 'last_reported': last_reported, 'lat': lat, 'lon': lon,
            'pricing_plan_id': pricing_plan_id})
           OVER (PARTITION BY system_id, bike_id ORDER BY seq) AS earlier
FROM (SELECT *, true AS is_free FROM $listings UNION ALL BY NAME SELECT *, 0 AS seq FROM bikes)
