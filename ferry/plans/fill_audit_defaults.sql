-- The older source shape given created_at and last_modified = the load time.
SELECT id, username, email, age, city, country, created_date, status, phone,
       timezone('UTC', last_login) AS last_login,
       TIMESTAMP '2025-01-02 00:00:00' AS created_at, TIMESTAMP '2025-01-02 00:00:00' AS last_modified
FROM user_source
