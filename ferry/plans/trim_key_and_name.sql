-- Standardized rows with id and user_name stripped of leading and trailing U+0020.
SELECT trim(id, ' ') AS id, trim(user_name, ' ') AS user_name, "Email", age, city, country, status, phone,
       created_at, last_modified
FROM user_staged
