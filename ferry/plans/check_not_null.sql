-- NULL counts of the source's mandatory columns in the raw layer.
SELECT column_name, CAST(n AS BIGINT) AS n_violations FROM (
    SELECT 'id' AS column_name, count(*) FILTER (WHERE id IS NULL) AS n FROM user_raw
    UNION ALL SELECT 'username', count(*) FILTER (WHERE username IS NULL) FROM user_raw
    UNION ALL SELECT 'email', count(*) FILTER (WHERE email IS NULL) FROM user_raw
)
