-- Raw rows that landed after a strictly newer version of the same key had landed (copies repeat).
WITH r AS (
    SELECT row_number() OVER () AS rn, trim(id, ' ') AS id, file_name, timezone('UTC', landed_at) AS landed_at,
           CASE WHEN regexp_full_match(last_modified, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z')
                THEN try_strptime(last_modified, '%Y-%m-%dT%H:%M:%S.%gZ') END AS v
    FROM user_raw
), k AS (SELECT * FROM r WHERE coalesce(id, '') <> '' AND v IS NOT NULL),
seen AS (
    SELECT a.rn, max(b.v) AS newest_seen
    FROM k a JOIN k b ON a.id = b.id AND b.landed_at < a.landed_at
    GROUP BY a.rn
)
SELECT k.id, k.file_name, k.landed_at, k.v AS last_modified, seen.newest_seen
FROM k JOIN seen ON k.rn = seen.rn
WHERE seen.newest_seen > k.v
