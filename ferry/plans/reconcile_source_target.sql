-- Key counts on each side and per-column mismatches between the cleaned source and the target.
WITH cleaned AS (
    SELECT CAST(id AS VARCHAR) AS id, trim(username, ' ') AS user_name, email AS "Email", CAST(age AS VARCHAR) AS age,
           city, country, status, phone, strftime(timezone('UTC', created_at), '%Y-%m-%d %H:%M:%S') AS created_at
    FROM user_source
    WHERE coalesce(trim(username, ' '), '') <> ''
), t AS (
    SELECT id, user_name, "Email", age, city, country, status, phone,
           strftime(timezone('UTC', created_at), '%Y-%m-%d %H:%M:%S') AS created_at
    FROM user_target
), m AS (
SELECT 'source_rows' AS metric, count(*) AS value FROM cleaned
UNION ALL SELECT 'target_rows', count(*) FROM t
UNION ALL SELECT 'only_in_source', count(*) FROM cleaned c WHERE NOT EXISTS (SELECT 1 FROM t WHERE t.id = c.id)
UNION ALL SELECT 'only_in_target', count(*) FROM t WHERE NOT EXISTS (SELECT 1 FROM cleaned c WHERE c.id = t.id)
UNION ALL SELECT 'in_both', count(*) FROM cleaned c JOIN t ON c.id = t.id
UNION ALL SELECT 'mismatch_user_name', count(*) FILTER (WHERE c.user_name IS DISTINCT FROM t.user_name) FROM cleaned c JOIN t ON c.id = t.id
UNION ALL SELECT 'mismatch_Email', count(*) FILTER (WHERE c."Email" IS DISTINCT FROM t."Email") FROM cleaned c JOIN t ON c.id = t.id
UNION ALL SELECT 'mismatch_age', count(*) FILTER (WHERE c.age IS DISTINCT FROM t.age) FROM cleaned c JOIN t ON c.id = t.id
UNION ALL SELECT 'mismatch_city', count(*) FILTER (WHERE c.city IS DISTINCT FROM t.city) FROM cleaned c JOIN t ON c.id = t.id
UNION ALL SELECT 'mismatch_country', count(*) FILTER (WHERE c.country IS DISTINCT FROM t.country) FROM cleaned c JOIN t ON c.id = t.id
UNION ALL SELECT 'mismatch_status', count(*) FILTER (WHERE c.status IS DISTINCT FROM t.status) FROM cleaned c JOIN t ON c.id = t.id
UNION ALL SELECT 'mismatch_phone', count(*) FILTER (WHERE c.phone IS DISTINCT FROM t.phone) FROM cleaned c JOIN t ON c.id = t.id
UNION ALL SELECT 'mismatch_created_at', count(*) FILTER (WHERE c.created_at IS DISTINCT FROM t.created_at) FROM cleaned c JOIN t ON c.id = t.id
)
SELECT metric, CAST(value AS BIGINT) AS value FROM m
