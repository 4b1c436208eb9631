-- Target rows that change once one week's deliveries are withdrawn.
WITH mapped AS (
    SELECT DISTINCT withdrawn, id, username AS user_name, email AS "Email", age, city, country, status, phone,
           created_at, last_modified
    FROM (SELECT *, false AS withdrawn FROM user_raw
          UNION ALL SELECT *, true FROM user_raw
          WHERE landed_at < TIMESTAMPTZ '2024-07-01 00:00:00+00' OR landed_at >= TIMESTAMPTZ '2024-07-08 00:00:00+00')
), prepared AS (
    SELECT withdrawn, trim(id, ' ') AS id, trim(user_name, ' ') AS user_name, "Email", age, city, country, status, phone,
           CASE WHEN regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z')
                THEN strftime(try_strptime(created_at, '%Y-%m-%dT%H:%M:%S.%gZ'), '%Y-%m-%d %H:%M:%S') END AS created_at,
           last_modified,
           CASE WHEN regexp_full_match(last_modified, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z')
                THEN try_strptime(last_modified, '%Y-%m-%dT%H:%M:%S.%gZ') END AS version_ts
    FROM mapped
), migrated AS (
SELECT withdrawn, id, user_name, "Email", age, city, country, status, phone, created_at
FROM prepared
WHERE id IS NOT NULL AND id <> '' AND user_name IS NOT NULL AND user_name <> ''
QUALIFY row_number() OVER (
    PARTITION BY withdrawn, id
    ORDER BY version_ts DESC NULLS LAST, user_name ASC NULLS LAST, "Email" ASC NULLS LAST, age ASC NULLS LAST,
             city ASC NULLS LAST, country ASC NULLS LAST, status ASC NULLS LAST, phone ASC NULLS LAST,
             created_at ASC NULLS LAST, last_modified ASC NULLS LAST) = 1
)
SELECT b.id, CASE WHEN a.id IS NULL THEN 'delete' ELSE 'update' END AS op,
       a.user_name, a."Email", a.age, a.city, a.country, a.status, a.phone, a.created_at
FROM (FROM migrated WHERE NOT withdrawn) b LEFT JOIN (FROM migrated WHERE withdrawn) a ON a.id = b.id
WHERE a.id IS NULL OR a.user_name IS DISTINCT FROM b.user_name
   OR a."Email" IS DISTINCT FROM b."Email"
   OR a.age IS DISTINCT FROM b.age
   OR a.city IS DISTINCT FROM b.city
   OR a.country IS DISTINCT FROM b.country
   OR a.status IS DISTINCT FROM b.status
   OR a.phone IS DISTINCT FROM b.phone
   OR a.created_at IS DISTINCT FROM b.created_at
