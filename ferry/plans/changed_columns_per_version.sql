-- For each key's successive distinct versions, the attribute columns that changed.
WITH d AS (
    SELECT DISTINCT id, username, email, age, city, country, created_date, status, phone, last_login, created_at,
           last_modified
    FROM user_raw
), k AS (
    SELECT trim(id, ' ') AS key, username, email, age, city, country, status, phone, created_at,
           try_strptime(last_modified, '%Y-%m-%dT%H:%M:%S.%gZ') AS v
    FROM d
    WHERE coalesce(trim(id, ' '), '') <> ''
      AND regexp_full_match(last_modified, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z')
      AND try_strptime(last_modified, '%Y-%m-%dT%H:%M:%S.%gZ') IS NOT NULL
), s AS (
    SELECT *,
           row_number() OVER w AS version_no,
           lag(username) OVER w AS p_username, lag(email) OVER w AS p_email, lag(age) OVER w AS p_age,
           lag(city) OVER w AS p_city, lag(country) OVER w AS p_country, lag(status) OVER w AS p_status,
           lag(phone) OVER w AS p_phone
    FROM k
    WINDOW w AS (PARTITION BY key ORDER BY v, username NULLS LAST, email NULLS LAST, age NULLS LAST,
                 city NULLS LAST, country NULLS LAST, status NULLS LAST, phone NULLS LAST, created_at NULLS LAST)
)
SELECT key AS id, CAST(version_no AS INTEGER) AS version_no, v AS last_modified,
       CASE WHEN version_no = 1 THEN CAST([] AS VARCHAR[]) ELSE list_filter([
           CASE WHEN username IS DISTINCT FROM p_username THEN 'username' END,
           CASE WHEN email IS DISTINCT FROM p_email THEN 'email' END,
           CASE WHEN age IS DISTINCT FROM p_age THEN 'age' END,
           CASE WHEN city IS DISTINCT FROM p_city THEN 'city' END,
           CASE WHEN country IS DISTINCT FROM p_country THEN 'country' END,
           CASE WHEN status IS DISTINCT FROM p_status THEN 'status' END,
           CASE WHEN phone IS DISTINCT FROM p_phone THEN 'phone' END], lambda x: x IS NOT NULL) END AS changed
FROM s
