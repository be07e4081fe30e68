-- The load rows that name a system and an existing snapshot time.
SELECT * REPLACE (try_cast(trim(r.system_update_time) AS TIMESTAMP) AS system_update_time)
FROM load_rows r
WHERE r.system_id IS NOT NULL
  AND regexp_full_match(r.system_update_time, ' *\d{4}-\d\d-\d\d ([01]\d|2[0-3])(:[0-5]\d){2} *')
  AND year(try_cast(trim(r.system_update_time) AS TIMESTAMP)) > 0
