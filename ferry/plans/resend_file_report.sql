-- Per file: rows, rows already delivered by an earlier-landed file, and whether all were.
WITH r AS (
    SELECT *, timezone('UTC', landed_at) AS landed,
           min(timezone('UTC', landed_at)) OVER (PARTITION BY id, username, email, age, city, country, created_date,
                                                 status, phone, last_login, created_at, last_modified) AS first_landed
    FROM user_raw
)
SELECT file_name, min(landed) AS landed_at, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE first_landed < landed) AS BIGINT) AS n_repeated,
       count(*) FILTER (WHERE first_landed < landed) = count(*) AS fully_repeated
FROM r GROUP BY file_name
