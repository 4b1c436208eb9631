-- Standardized values longer than the target's VARCHAR lengths.
WITH limits AS (
    SELECT column_name, max_length FROM column_specs WHERE table_name = 'target' AND declared_type = 'VARCHAR'
), v AS (
    SELECT 'id' AS column_name, id AS value FROM user_staged
    UNION ALL SELECT 'user_name', user_name FROM user_staged
    UNION ALL SELECT 'Email', "Email" FROM user_staged
    UNION ALL SELECT 'age', age FROM user_staged
    UNION ALL SELECT 'city', city FROM user_staged
    UNION ALL SELECT 'country', country FROM user_staged
    UNION ALL SELECT 'status', status FROM user_staged
    UNION ALL SELECT 'phone', phone FROM user_staged
)
SELECT l.column_name, l.max_length,
       CAST(count(*) FILTER (WHERE length(v.value) > l.max_length) AS BIGINT) AS n_violations
FROM limits l JOIN v ON v.column_name = l.column_name
GROUP BY l.column_name, l.max_length
