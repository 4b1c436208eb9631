-- Rows the target receives from the raw user layer (DuckDB dialect; tables as views).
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
)
SELECT id, user_name, "Email", age, city, country, status, phone, created_at
FROM prepared
WHERE id IS NOT NULL AND id <> '' AND user_name IS NOT NULL AND user_name <> ''
QUALIFY row_number() OVER (
    PARTITION BY id
    ORDER BY version_ts DESC NULLS LAST, user_name ASC NULLS LAST, "Email" ASC NULLS LAST, age ASC NULLS LAST,
             city ASC NULLS LAST, country ASC NULLS LAST, status ASC NULLS LAST, phone ASC NULLS LAST,
             created_at ASC NULLS LAST, last_modified ASC NULLS LAST) = 1
