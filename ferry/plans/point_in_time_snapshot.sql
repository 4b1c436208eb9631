-- The flagship over raw versions whose last_modified is at or before 2024-07-01 (UTC).
WITH cut AS (
    SELECT * FROM user_raw
    WHERE regexp_full_match(last_modified, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z')
      AND try_strptime(last_modified, '%Y-%m-%dT%H:%M:%S.%gZ') <= TIMESTAMP '2024-07-01 00:00:00'
), mapped AS (
    SELECT DISTINCT id, username AS user_name, email AS "Email", age, city, country, status, phone,
           created_at, last_modified
    FROM cut
), prepared AS (
    SELECT trim(id, ' ') AS id, trim(user_name, ' ') AS user_name, "Email", age, city, country, status, phone,
           CASE WHEN regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z')
                THEN strftime(try_strptime(created_at, '%Y-%m-%dT%H:%M:%S.%gZ'), '%Y-%m-%d %H:%M:%S') END AS created_at,
           last_modified, try_strptime(last_modified, '%Y-%m-%dT%H:%M:%S.%gZ') AS v
    FROM mapped
)
SELECT id, user_name, "Email", age, city, country, status, phone, created_at
FROM prepared
WHERE coalesce(id, '') <> '' AND coalesce(user_name, '') <> ''
QUALIFY row_number() OVER (
    PARTITION BY id
    ORDER BY v DESC NULLS LAST, user_name NULLS LAST, "Email" NULLS LAST, age NULLS LAST, city NULLS LAST,
             country NULLS LAST, status NULLS LAST, phone NULLS LAST, created_at NULLS LAST,
             last_modified NULLS LAST) = 1
