-- The new table after inserting the subset: phone and last_login NULL, audit columns the load time.
SELECT id, username, email, age, city, country, created_date, status, CAST(NULL AS VARCHAR) AS phone,
       CAST(NULL AS TIMESTAMP) AS last_login, TIMESTAMP '2025-01-02 00:00:00' AS created_at,
       TIMESTAMP '2025-01-02 00:00:00' AS last_modified
FROM user_source
