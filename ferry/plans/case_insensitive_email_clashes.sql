-- Emails equal after trimming and lower-casing, held by two or more migrated ids.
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
                THEN try_strptime(last_modified, '%Y-%m-%dT%H:%M:%S.%gZ') END AS v
    FROM mapped
), migrated AS (
    SELECT * FROM prepared
    WHERE coalesce(id, '') <> '' AND coalesce(user_name, '') <> ''
    QUALIFY row_number() OVER (
        PARTITION BY id
        ORDER BY v DESC NULLS LAST, user_name NULLS LAST, "Email" NULLS LAST, age NULLS LAST, city NULLS LAST,
                 country NULLS LAST, status NULLS LAST, phone NULLS LAST, created_at NULLS LAST,
                 last_modified NULLS LAST) = 1
)
SELECT lower(trim("Email", ' ')) AS email_normalized, CAST(count(DISTINCT id) AS BIGINT) AS n_ids,
       CAST(count(DISTINCT "Email") AS BIGINT) AS n_spellings
FROM migrated WHERE "Email" IS NOT NULL
GROUP BY lower(trim("Email", ' '))
HAVING count(DISTINCT id) >= 2
