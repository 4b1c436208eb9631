-- Target after applying the latest change per trimmed key; last_modified moves only on real changes.
WITH c AS (
    SELECT trim(id, ' ') AS id, user_name, "Email", age, city, country, status, phone
    FROM user_changes
    QUALIFY row_number() OVER (PARTITION BY trim(id, ' ') ORDER BY requested_at DESC, change_id DESC) = 1
)
SELECT t.id, CASE WHEN c.id IS NOT NULL THEN c.user_name ELSE t.user_name END AS user_name, CASE WHEN c.id IS NOT NULL THEN c."Email" ELSE t."Email" END AS "Email", CASE WHEN c.id IS NOT NULL THEN c.age ELSE t.age END AS age, CASE WHEN c.id IS NOT NULL THEN c.city ELSE t.city END AS city, CASE WHEN c.id IS NOT NULL THEN c.country ELSE t.country END AS country, CASE WHEN c.id IS NOT NULL THEN c.status ELSE t.status END AS status, CASE WHEN c.id IS NOT NULL THEN c.phone ELSE t.phone END AS phone,
       timezone('UTC', t.created_at) AS created_at,
       CASE WHEN c.id IS NOT NULL AND (c.user_name IS DISTINCT FROM t.user_name OR c."Email" IS DISTINCT FROM t."Email" OR c.age IS DISTINCT FROM t.age OR c.city IS DISTINCT FROM t.city OR c.country IS DISTINCT FROM t.country OR c.status IS DISTINCT FROM t.status OR c.phone IS DISTINCT FROM t.phone) THEN TIMESTAMP '2025-01-02 00:00:00' ELSE timezone('UTC', t.last_modified) END AS last_modified
FROM user_target t LEFT JOIN c ON c.id = t.id
