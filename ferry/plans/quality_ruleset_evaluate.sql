-- The raw-layer ruleset on mapped raw rows.
WITH n AS (SELECT count(*) AS total FROM user_raw),
ids AS (SELECT id AS v, count(*) AS c FROM user_raw GROUP BY id),
emails AS (SELECT email AS v, count(*) AS c FROM user_raw GROUP BY email),
r AS (
    SELECT 'ColumnCount > 0' AS rule, 12.0 AS observed
    UNION ALL SELECT 'IsComplete id', count(id) / count(*) FROM user_raw
    UNION ALL SELECT 'IsComplete user_name', count(username) / count(*) FROM user_raw
    UNION ALL SELECT 'IsComplete Email', count(email) / count(*) FROM user_raw
    UNION ALL SELECT 'IsUnique id', (SELECT count(*) FILTER (WHERE v IS NOT NULL AND c = 1) FROM ids) / (SELECT total FROM n)
    UNION ALL SELECT 'IsUnique Email', (SELECT count(*) FILTER (WHERE v IS NOT NULL AND c = 1) FROM emails) / (SELECT total FROM n)
)
SELECT rule, CAST(observed AS DOUBLE) AS observed,
       CASE WHEN rule = 'ColumnCount > 0' THEN observed > 0 ELSE observed = 1.0 END AS passed
FROM r
