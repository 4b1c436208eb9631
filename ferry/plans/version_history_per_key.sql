-- Per trimmed key: rows, distinct versions, files and the range of valid version times.
WITH r AS (
    SELECT trim(id, ' ') AS k, *,
           CASE WHEN regexp_full_match(last_modified, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z')
                THEN try_strptime(last_modified, '%Y-%m-%dT%H:%M:%S.%gZ') END AS v
    FROM user_raw
    WHERE coalesce(trim(id, ' '), '') <> ''
)
SELECT k AS id, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(DISTINCT (id, username, email, age, city, country, created_date, status, phone, last_login,
                            created_at, last_modified)) AS BIGINT) AS n_versions,
       CAST(count(DISTINCT file_name) AS BIGINT) AS n_files,
       min(v) AS first_modified, max(v) AS last_modified
FROM r GROUP BY k
