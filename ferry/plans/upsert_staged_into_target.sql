-- Target after merging the load's candidates: new ids inserted, changed ids updated.
WITH cand AS (
    SELECT trim(id, ' ') AS id, trim(user_name, ' ') AS user_name, "Email", age, city, country, status, phone,
           CASE WHEN regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z')
                THEN strftime(try_strptime(created_at, '%Y-%m-%dT%H:%M:%S.%gZ'), '%Y-%m-%d %H:%M:%S') END AS created_at,
           last_modified,
           CASE WHEN regexp_full_match(last_modified, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z')
                THEN try_strptime(last_modified, '%Y-%m-%dT%H:%M:%S.%gZ') END AS v
    FROM user_staged
), loaded AS (
    SELECT id, user_name, "Email", age, city, country, status, phone, created_at FROM cand
    WHERE coalesce(id, '') <> '' AND coalesce(user_name, '') <> ''
    QUALIFY row_number() OVER (
        PARTITION BY id
        ORDER BY v DESC NULLS LAST, user_name NULLS LAST, "Email" NULLS LAST, age NULLS LAST, city NULLS LAST,
                 country NULLS LAST, status NULLS LAST, phone NULLS LAST, created_at NULLS LAST,
                 last_modified NULLS LAST) = 1
)
SELECT coalesce(t.id, c.id) AS id,
       CASE WHEN c.id IS NOT NULL THEN c.user_name ELSE t.user_name END AS user_name, CASE WHEN c.id IS NOT NULL THEN c."Email" ELSE t."Email" END AS "Email", CASE WHEN c.id IS NOT NULL THEN c.age ELSE t.age END AS age, CASE WHEN c.id IS NOT NULL THEN c.city ELSE t.city END AS city, CASE WHEN c.id IS NOT NULL THEN c.country ELSE t.country END AS country, CASE WHEN c.id IS NOT NULL THEN c.status ELSE t.status END AS status, CASE WHEN c.id IS NOT NULL THEN c.phone ELSE t.phone END AS phone,
       CASE WHEN t.id IS NOT NULL THEN timezone('UTC', t.created_at) ELSE try_strptime(c.created_at, '%Y-%m-%d %H:%M:%S') END
           AS created_at,
       CASE WHEN t.id IS NULL THEN TIMESTAMP '2025-01-02 00:00:00'
            WHEN c.id IS NOT NULL AND (c.user_name IS DISTINCT FROM t.user_name OR c."Email" IS DISTINCT FROM t."Email" OR c.age IS DISTINCT FROM t.age OR c.city IS DISTINCT FROM t.city OR c.country IS DISTINCT FROM t.country OR c.status IS DISTINCT FROM t.status OR c.phone IS DISTINCT FROM t.phone) THEN TIMESTAMP '2025-01-02 00:00:00'
            ELSE timezone('UTC', t.last_modified) END AS last_modified
FROM user_target t FULL OUTER JOIN loaded c ON c.id = t.id
