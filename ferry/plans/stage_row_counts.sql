-- Rows after each stage of the flagship transformation.
WITH d AS (
    SELECT DISTINCT id, username AS user_name, email, age, city, country, status, phone, created_at, last_modified
    FROM user_raw
), r AS (
    SELECT trim(id, ' ') AS id FROM d
    WHERE coalesce(trim(id, ' '), '') <> '' AND coalesce(trim(user_name, ' '), '') <> ''
)
SELECT 'read' AS stage, CAST(count(*) AS BIGINT) AS n_rows FROM user_raw
UNION ALL SELECT 'exact_dedup', CAST(count(*) AS BIGINT) FROM d
UNION ALL SELECT 'required', CAST(count(*) AS BIGINT) FROM r
UNION ALL SELECT 'key_dedup', CAST(count(DISTINCT id) AS BIGINT) FROM r
