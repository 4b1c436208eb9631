-- The load's candidates with the columns too long for the target, and whether each row is loaded.
WITH cand AS (
    SELECT trim(id, ' ') AS id, trim(user_name, ' ') AS user_name, "Email", age, city, country, status, phone,
           CASE WHEN regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z')
                THEN strftime(try_strptime(created_at, '%Y-%m-%dT%H:%M:%S.%gZ'), '%Y-%m-%d %H:%M:%S') END AS created_at,
           last_modified,
           CASE WHEN regexp_full_match(last_modified, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z')
                THEN try_strptime(last_modified, '%Y-%m-%dT%H:%M:%S.%gZ') END AS v
    FROM user_staged
), loaded AS (
    SELECT id, user_name, "Email", age, city, country, status, phone, created_at FROM cand
    WHERE coalesce(id, '') <> '' AND coalesce(user_name, '') <> ''
    QUALIFY row_number() OVER (
        PARTITION BY id
        ORDER BY v DESC NULLS LAST, user_name NULLS LAST, "Email" NULLS LAST, age NULLS LAST, city NULLS LAST,
                 country NULLS LAST, status NULLS LAST, phone NULLS LAST, created_at NULLS LAST,
                 last_modified NULLS LAST) = 1
), marked AS (
    SELECT *, [c FOR c IN [
        CASE WHEN length(id) > 255 THEN 'id' END, CASE WHEN length(user_name) > 255 THEN 'user_name' END,
        CASE WHEN length("Email") > 255 THEN 'Email' END, CASE WHEN length(age) > 50 THEN 'age' END,
        CASE WHEN length(city) > 100 THEN 'city' END, CASE WHEN length(country) > 100 THEN 'country' END,
        CASE WHEN length(status) > 50 THEN 'status' END, CASE WHEN length(phone) > 50 THEN 'phone' END
    ] IF c IS NOT NULL] AS too_long
    FROM loaded
)
SELECT *, len(too_long) = 0 AS loaded FROM marked
