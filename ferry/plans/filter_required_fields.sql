-- Standardized rows whose trimmed id and user_name are present.
SELECT trim(id, ' ') AS id, trim(user_name, ' ') AS user_name, "Email", age, city, country, status, phone,
       created_at, last_modified
FROM user_staged
WHERE coalesce(trim(id, ' '), '') <> '' AND coalesce(trim(user_name, ' '), '') <> ''
