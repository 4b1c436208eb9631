-- Row counts the three jobs report in one full run from the source table.
SELECT 'extracted' AS stage, CAST(count(*) AS BIGINT) AS n_rows FROM user_source
UNION ALL SELECT 'load_read', CAST(count(*) AS BIGINT) FROM (
    SELECT DISTINCT id, username, email, age, city, country, status, phone, created_at, last_modified FROM user_source)
UNION ALL SELECT 'load_deduplicated', CAST(count(*) AS BIGINT) FROM user_source
    WHERE coalesce(trim(username, ' '), '') <> ''
