-- Standardized id values that are NULL or repeated.
SELECT id, CAST(count(*) AS BIGINT) AS n_rows
FROM user_staged
GROUP BY id
HAVING id IS NULL OR count(*) > 1
