-- Source rows with 2024-06-01 < last_modified <= 2024-07-01 (UTC).
SELECT id, username, email, age, city, country, created_date, status, phone,
       timezone('UTC', last_login) AS last_login, timezone('UTC', created_at) AS created_at,
       timezone('UTC', last_modified) AS last_modified
FROM user_source
WHERE timezone('UTC', last_modified) > TIMESTAMP '2024-06-01 00:00:00'
  AND timezone('UTC', last_modified) <= TIMESTAMP '2024-07-01 00:00:00'
