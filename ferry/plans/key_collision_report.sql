-- Trimmed keys reached from at least two distinct raw spellings.
SELECT trim(id, ' ') AS id, CAST(count(DISTINCT id) AS BIGINT) AS n_spellings, CAST(count(*) AS BIGINT) AS n_rows
FROM user_raw
WHERE coalesce(trim(id, ' '), '') <> ''
GROUP BY trim(id, ' ')
HAVING count(DISTINCT id) >= 2
