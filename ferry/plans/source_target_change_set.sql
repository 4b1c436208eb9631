-- Inserts, deletes and updates that bring the target in line with the cleaned source.
WITH cleaned AS (
    SELECT CAST(id AS VARCHAR) AS id, trim(username, ' ') AS user_name, email AS "Email", CAST(age AS VARCHAR) AS age,
           city, country, status, phone, strftime(timezone('UTC', created_at), '%Y-%m-%d %H:%M:%S') AS created_at
    FROM user_source
    WHERE coalesce(trim(username, ' '), '') <> ''
), t AS (
    SELECT id, user_name, "Email", age, city, country, status, phone,
           strftime(timezone('UTC', created_at), '%Y-%m-%d %H:%M:%S') AS created_at
    FROM user_target
)
SELECT coalesce(c.id, t.id) AS id,
       CASE WHEN t.id IS NULL THEN 'insert' WHEN c.id IS NULL THEN 'delete' ELSE 'update' END AS op
FROM cleaned c FULL OUTER JOIN t ON c.id = t.id
WHERE c.id IS NULL OR t.id IS NULL OR c.user_name IS DISTINCT FROM t.user_name OR c."Email" IS DISTINCT FROM t."Email" OR c.age IS DISTINCT FROM t.age OR c.city IS DISTINCT FROM t.city OR c.country IS DISTINCT FROM t.country OR c.status IS DISTINCT FROM t.status OR c.phone IS DISTINCT FROM t.phone OR c.created_at IS DISTINCT FROM t.created_at
