-- Raw rows without created_date and last_login.
SELECT id, username, email, age, city, country, status, phone, created_at, last_modified, file_name,
       timezone('UTC', landed_at) AS landed_at
FROM user_raw
