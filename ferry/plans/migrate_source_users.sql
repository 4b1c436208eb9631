-- The typed source rendered as text and migrated: one row per source id with a non-empty trimmed name.
SELECT CAST(id AS VARCHAR) AS id, trim(username, ' ') AS user_name, email AS "Email", CAST(age AS VARCHAR) AS age,
       city, country, status, phone,
       strftime(timezone('UTC', created_at), '%Y-%m-%d %H:%M:%S') AS created_at
FROM user_source
WHERE coalesce(trim(username, ' '), '') <> ''
