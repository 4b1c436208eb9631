-- The older source shape migrated: as the full table, with created_at NULL.
SELECT CAST(id AS VARCHAR) AS id, trim(username, ' ') AS user_name, email AS "Email", CAST(age AS VARCHAR) AS age,
       city, country, status, phone, CAST(NULL AS VARCHAR) AS created_at
FROM user_source
WHERE coalesce(trim(username, ' '), '') <> ''
