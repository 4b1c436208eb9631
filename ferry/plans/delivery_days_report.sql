-- Per UTC calendar day from the first to the last landing: files, re-sent files, rows, keys (zeros on empty days).
WITH r AS (
    SELECT CAST(timezone('UTC', landed_at) AS DATE) AS d, file_name, trim(id, ' ') AS k FROM user_raw
), cal AS (
    SELECT CAST(unnest(generate_series(CAST(min(d) AS TIMESTAMP), CAST(max(d) AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE)
           AS landing_day
    FROM r
), per AS (
    SELECT d, count(DISTINCT file_name) AS nf,
           count(DISTINCT file_name) FILTER (WHERE ends_with(file_name, '_resend.csv')) AS nr,
           count(*) AS n, count(DISTINCT k) FILTER (WHERE coalesce(k, '') <> '') AS nk
    FROM r GROUP BY d
)
SELECT landing_day, CAST(coalesce(nf, 0) AS BIGINT) AS n_files, CAST(coalesce(nr, 0) AS BIGINT) AS n_resent_files,
       CAST(coalesce(n, 0) AS BIGINT) AS n_rows, CAST(coalesce(nk, 0) AS BIGINT) AS n_keys
FROM cal LEFT JOIN per ON per.d = cal.landing_day
