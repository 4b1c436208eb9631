-- Target after merging the cleaned source rows changed in (2024-06-01, 2024-07-01].
WITH loaded AS (
    SELECT CAST(id AS VARCHAR) AS id, trim(username, ' ') AS user_name, email AS "Email", CAST(age AS VARCHAR) AS age,
           city, country, status, phone, strftime(timezone('UTC', created_at), '%Y-%m-%d %H:%M:%S') AS created_at
    FROM user_source
    WHERE coalesce(trim(username, ' '), '') <> ''
      AND timezone('UTC', last_modified) > TIMESTAMP '2024-06-01 00:00:00'
      AND timezone('UTC', last_modified) <= TIMESTAMP '2024-07-01 00:00:00'
)
SELECT coalesce(t.id, c.id) AS id,
       CASE WHEN c.id IS NOT NULL THEN c.user_name ELSE t.user_name END AS user_name, CASE WHEN c.id IS NOT NULL THEN c."Email" ELSE t."Email" END AS "Email", CASE WHEN c.id IS NOT NULL THEN c.age ELSE t.age END AS age, CASE WHEN c.id IS NOT NULL THEN c.city ELSE t.city END AS city, CASE WHEN c.id IS NOT NULL THEN c.country ELSE t.country END AS country, CASE WHEN c.id IS NOT NULL THEN c.status ELSE t.status END AS status, CASE WHEN c.id IS NOT NULL THEN c.phone ELSE t.phone END AS phone,
       CASE WHEN t.id IS NOT NULL THEN timezone('UTC', t.created_at) ELSE try_strptime(c.created_at, '%Y-%m-%d %H:%M:%S') END
           AS created_at,
       CASE WHEN t.id IS NULL THEN TIMESTAMP '2025-01-02 00:00:00'
            WHEN c.id IS NOT NULL AND (c.user_name IS DISTINCT FROM t.user_name OR c."Email" IS DISTINCT FROM t."Email" OR c.age IS DISTINCT FROM t.age OR c.city IS DISTINCT FROM t.city OR c.country IS DISTINCT FROM t.country OR c.status IS DISTINCT FROM t.status OR c.phone IS DISTINCT FROM t.phone) THEN TIMESTAMP '2025-01-02 00:00:00'
            ELSE timezone('UTC', t.last_modified) END AS last_modified
FROM user_target t FULL OUTER JOIN loaded c ON c.id = t.id
