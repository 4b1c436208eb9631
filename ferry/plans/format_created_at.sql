-- Standardized rows with created_at in the target's datetime text.
SELECT id, user_name, "Email", age, city, country, status, phone,
       CASE WHEN regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z')
            THEN strftime(try_strptime(created_at, '%Y-%m-%dT%H:%M:%S.%gZ'), '%Y-%m-%d %H:%M:%S') END AS created_at,
       last_modified
FROM user_staged
