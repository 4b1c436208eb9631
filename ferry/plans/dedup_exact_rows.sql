-- Distinct rows over the twelve file columns.
SELECT DISTINCT id, username, email, age, city, country, created_date, status, phone, last_login, created_at,
       last_modified
FROM user_raw
