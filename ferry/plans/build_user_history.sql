-- The periods during which each user's cleaned values held.
WITH mapped AS (
    SELECT DISTINCT id, username AS user_name, email AS "Email", age, city, country, status, phone,
           created_at, last_modified
    FROM user_raw
), prepared AS (
    SELECT trim(id, ' ') AS id, trim(user_name, ' ') AS user_name, "Email", age, city, country, status, phone,
           CASE WHEN regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z')
                THEN strftime(try_strptime(created_at, '%Y-%m-%dT%H:%M:%S.%gZ'), '%Y-%m-%d %H:%M:%S') END AS created_at,
           last_modified,
           CASE WHEN regexp_full_match(last_modified, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z')
                THEN try_strptime(last_modified, '%Y-%m-%dT%H:%M:%S.%gZ') END AS version_ts
    FROM mapped
), versions AS (
SELECT id, user_name, "Email", age, city, country, status, phone, created_at, version_ts
FROM prepared
WHERE id IS NOT NULL AND id <> '' AND user_name IS NOT NULL AND user_name <> '' AND version_ts IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY id, version_ts
    ORDER BY version_ts DESC NULLS LAST, user_name ASC NULLS LAST, "Email" ASC NULLS LAST, age ASC NULLS LAST,
             city ASC NULLS LAST, country ASC NULLS LAST, status ASC NULLS LAST, phone ASC NULLS LAST,
             created_at ASC NULLS LAST, last_modified ASC NULLS LAST) = 1
), starts AS (
    SELECT * FROM versions
    WINDOW w AS (PARTITION BY id ORDER BY version_ts)
    QUALIFY row_number() OVER w = 1
         OR user_name IS DISTINCT FROM lag(user_name) OVER w
         OR "Email" IS DISTINCT FROM lag("Email") OVER w
         OR age IS DISTINCT FROM lag(age) OVER w
         OR city IS DISTINCT FROM lag(city) OVER w
         OR country IS DISTINCT FROM lag(country) OVER w
         OR status IS DISTINCT FROM lag(status) OVER w
         OR phone IS DISTINCT FROM lag(phone) OVER w
         OR created_at IS DISTINCT FROM lag(created_at) OVER w
)
SELECT id, version_ts AS valid_from, lead(version_ts) OVER (PARTITION BY id ORDER BY version_ts) AS valid_to,
       user_name, "Email", age, city, country, status, phone, created_at
FROM starts
