-- Exact profile of every mapped raw column.
WITH v AS (
    SELECT 'id' AS column_name, id AS value FROM user_raw
    UNION ALL SELECT 'user_name', username FROM user_raw
    UNION ALL SELECT 'Email', email FROM user_raw
    UNION ALL SELECT 'age', age FROM user_raw
    UNION ALL SELECT 'city', city FROM user_raw
    UNION ALL SELECT 'country', country FROM user_raw
    UNION ALL SELECT 'status', status FROM user_raw
    UNION ALL SELECT 'phone', phone FROM user_raw
    UNION ALL SELECT 'created_date', created_date FROM user_raw
    UNION ALL SELECT 'last_login', last_login FROM user_raw
    UNION ALL SELECT 'created_at', created_at FROM user_raw
    UNION ALL SELECT 'last_modified', last_modified FROM user_raw
), p AS (
    SELECT column_name, count(*) FILTER (WHERE value IS NULL) AS null_count, count(DISTINCT value) AS distinct_count,
           min(length(value)) AS min_length, max(length(value)) AS max_length
    FROM v GROUP BY column_name
)
SELECT column_name, 'null_count' AS metric, CAST(null_count AS BIGINT) AS value FROM p
UNION ALL SELECT column_name, 'distinct_count', CAST(distinct_count AS BIGINT) FROM p
UNION ALL SELECT column_name, 'min_length', CAST(min_length AS BIGINT) FROM p
UNION ALL SELECT column_name, 'max_length', CAST(max_length AS BIGINT) FROM p
