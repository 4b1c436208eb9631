-- Raw rows with the three timestamp columns parsed strictly as UTC.
SELECT id, username, email, age, city, country, created_date, status, phone,
       CASE WHEN regexp_full_match(last_login, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z')
            THEN try_strptime(last_login, '%Y-%m-%dT%H:%M:%S.%gZ') END AS last_login,
       CASE WHEN regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z')
            THEN try_strptime(created_at, '%Y-%m-%dT%H:%M:%S.%gZ') END AS created_at,
       CASE WHEN regexp_full_match(last_modified, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z')
            THEN try_strptime(last_modified, '%Y-%m-%dT%H:%M:%S.%gZ') END AS last_modified,
       file_name, timezone('UTC', landed_at) AS landed_at
FROM user_raw
