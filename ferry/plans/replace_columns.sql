-- Standardized rows with key and name trimmed and created_at in the target's form.
SELECT * REPLACE (
    trim(id, ' ') AS id, trim(user_name, ' ') AS user_name,
    CASE WHEN regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z')
         THEN strftime(try_strptime(created_at, '%Y-%m-%dT%H:%M:%S.%gZ'), '%Y-%m-%d %H:%M:%S') END AS created_at)
FROM user_staged
