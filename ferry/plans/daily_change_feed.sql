-- What the load at the end of each landing day inserts or updates.
WITH prepared AS (
    SELECT CAST(timezone('UTC', landed_at) AS DATE) AS load_day, trim(id, ' ') AS id, trim(username, ' ') AS user_name, email AS "Email",
           age, city, country, status, phone,
           CASE WHEN regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z')
                THEN strftime(try_strptime(created_at, '%Y-%m-%dT%H:%M:%S.%gZ'), '%Y-%m-%d %H:%M:%S') END AS created_at,
           last_modified,
           CASE WHEN regexp_full_match(last_modified, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z')
                THEN try_strptime(last_modified, '%Y-%m-%dT%H:%M:%S.%gZ') END AS v
    FROM user_raw
), ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY id
        ORDER BY v DESC NULLS LAST, user_name NULLS LAST, "Email" NULLS LAST, age NULLS LAST, city NULLS LAST, country NULLS LAST,
                 status NULLS LAST, phone NULLS LAST, created_at NULLS LAST, last_modified NULLS LAST) AS place
    FROM prepared WHERE coalesce(id, '') <> '' AND coalesce(user_name, '') <> ''
), days AS (
    SELECT id, load_day, min(min(place)) OVER (PARTITION BY id ORDER BY load_day) AS place FROM ranked GROUP BY id, load_day
), held AS (
    SELECT days.load_day, r.* EXCLUDE (load_day, last_modified, v, place) FROM days JOIN ranked r USING (id, place)
)
SELECT load_day, id, CASE WHEN row_number() OVER w = 1 THEN 'insert' ELSE 'update' END AS op,
       user_name, "Email", age, city, country, status, phone, created_at
FROM held
WINDOW w AS (PARTITION BY id ORDER BY load_day)
QUALIFY row_number() OVER w = 1 OR (user_name, "Email", age, city, country, status, phone, created_at) IS DISTINCT FROM
    lag((user_name, "Email", age, city, country, status, phone, created_at)) OVER w
