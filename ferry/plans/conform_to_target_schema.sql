-- Standardized rows narrowed to the target's writable columns; created_at as a timestamp.
SELECT id, user_name, "Email", age, city, country, status, phone,
       CASE WHEN regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z')
            THEN try_strptime(created_at, '%Y-%m-%dT%H:%M:%S.%gZ') END AS created_at
FROM user_staged
