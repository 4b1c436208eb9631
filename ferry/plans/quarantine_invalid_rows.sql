-- Rows the required-field filter removes after the flagship's first stages, with the reason.
WITH d AS (
    SELECT DISTINCT id, username AS user_name, email AS "Email", age, city, country, status, phone, created_at,
           last_modified
    FROM user_raw
), p AS (
    SELECT trim(id, ' ') AS id, trim(user_name, ' ') AS user_name, "Email", age, city, country, status, phone,
           CASE WHEN regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z')
                THEN strftime(try_strptime(created_at, '%Y-%m-%dT%H:%M:%S.%gZ'), '%Y-%m-%d %H:%M:%S') END AS created_at,
           last_modified
    FROM d
)
SELECT *, CASE WHEN coalesce(id, '') = '' THEN 'missing_id' ELSE 'missing_user_name' END AS reason
FROM p
WHERE coalesce(id, '') = '' OR coalesce(user_name, '') = ''
