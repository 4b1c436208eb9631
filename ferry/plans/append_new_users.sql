-- Target plus the load's candidates whose id it lacks.
WITH cand AS (
    SELECT trim(id, ' ') AS id, trim(user_name, ' ') AS user_name, "Email", age, city, country, status, phone,
           CASE WHEN regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z')
                THEN strftime(try_strptime(created_at, '%Y-%m-%dT%H:%M:%S.%gZ'), '%Y-%m-%d %H:%M:%S') END AS created_at,
           last_modified,
           CASE WHEN regexp_full_match(last_modified, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z')
                THEN try_strptime(last_modified, '%Y-%m-%dT%H:%M:%S.%gZ') END AS v
    FROM user_staged
), loaded AS (
    SELECT id, user_name, "Email", age, city, country, status, phone, created_at FROM cand
    WHERE coalesce(id, '') <> '' AND coalesce(user_name, '') <> ''
    QUALIFY row_number() OVER (
        PARTITION BY id
        ORDER BY v DESC NULLS LAST, user_name NULLS LAST, "Email" NULLS LAST, age NULLS LAST, city NULLS LAST,
                 country NULLS LAST, status NULLS LAST, phone NULLS LAST, created_at NULLS LAST,
                 last_modified NULLS LAST) = 1
)
SELECT id, user_name, "Email", age, city, country, status, phone, timezone('UTC', created_at) AS created_at,
       timezone('UTC', last_modified) AS last_modified
FROM user_target
UNION ALL
SELECT id, user_name, "Email", age, city, country, status, phone,
       try_strptime(created_at, '%Y-%m-%d %H:%M:%S') AS created_at, TIMESTAMP '2025-01-02 00:00:00' AS last_modified
FROM loaded c WHERE NOT EXISTS (SELECT 1 FROM user_target t WHERE t.id = c.id)
