-- One standardized row per trimmed id: newest valid last_modified, ties by the other columns.
WITH s AS (
    SELECT trim(id, ' ') AS id, user_name, "Email", age, city, country, status, phone, created_at, last_modified,
           CASE WHEN regexp_full_match(last_modified, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z')
                THEN try_strptime(last_modified, '%Y-%m-%dT%H:%M:%S.%gZ') END AS v
    FROM user_staged
)
SELECT id, user_name, "Email", age, city, country, status, phone, created_at, last_modified
FROM s
QUALIFY row_number() OVER (
    PARTITION BY id
    ORDER BY v DESC NULLS LAST, user_name NULLS LAST, "Email" NULLS LAST, age NULLS LAST, city NULLS LAST,
             country NULLS LAST, status NULLS LAST, phone NULLS LAST, created_at NULLS LAST,
             last_modified NULLS LAST) = 1
