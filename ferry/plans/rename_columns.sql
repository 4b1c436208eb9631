-- Raw rows with username renamed user_name and email renamed Email.
SELECT id, username AS user_name, email AS "Email", age, city, country, created_date, status, phone,
       last_login, created_at, last_modified, file_name, timezone('UTC', landed_at) AS landed_at
FROM user_raw
