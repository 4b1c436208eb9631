-- Per column, target rows that differ from what the latest load wrote.
WITH l AS (
    SELECT DISTINCT * REPLACE (date_trunc('second', created_at) AS created_at) FROM user_loads
    WHERE loaded_at = (SELECT max(loaded_at) FROM user_loads)
), t AS (SELECT * REPLACE (date_trunc('second', created_at) AS created_at) FROM user_target),
j AS (SELECT l.id AS loaded, t.id AS held FROM l FULL JOIN t ON t.id = l.id)
SELECT 'id' AS column_name, count(*) FILTER (WHERE loaded IS NULL OR held IS NULL) AS n_rows FROM j
UNION ALL SELECT 'user_name', count(*) FROM l JOIN t ON t.id = l.id WHERE l.user_name IS DISTINCT FROM t.user_name
UNION ALL SELECT 'Email', count(*) FROM l JOIN t ON t.id = l.id WHERE l."Email" IS DISTINCT FROM t."Email"
UNION ALL SELECT 'age', count(*) FROM l JOIN t ON t.id = l.id WHERE l.age IS DISTINCT FROM t.age
UNION ALL SELECT 'city', count(*) FROM l JOIN t ON t.id = l.id WHERE l.city IS DISTINCT FROM t.city
UNION ALL SELECT 'country', count(*) FROM l JOIN t ON t.id = l.id WHERE l.country IS DISTINCT FROM t.country
UNION ALL SELECT 'status', count(*) FROM l JOIN t ON t.id = l.id WHERE l.status IS DISTINCT FROM t.status
UNION ALL SELECT 'phone', count(*) FROM l JOIN t ON t.id = l.id WHERE l.phone IS DISTINCT FROM t.phone
UNION ALL SELECT 'created_at', count(*) FROM l JOIN t ON t.id = l.id WHERE l.created_at IS DISTINCT FROM t.created_at
