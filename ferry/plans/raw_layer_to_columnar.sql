-- The raw layer with its UTC landing day.
SELECT id, username, email, age, city, country, created_date, status, phone, last_login, created_at, last_modified,
       file_name, timezone('UTC', landed_at) AS landed_at, CAST(timezone('UTC', landed_at) AS DATE) AS landing_day
FROM user_raw
