-- Source accounts missing from the target, with the step of the migration that lost them.
SELECT DISTINCT id, CASE
    WHEN CAST(id AS VARCHAR) IN (SELECT trim(id, ' ') FROM user_staged WHERE id IS NOT NULL AND trim(user_name, ' ') <> '') THEN 'write'
    WHEN CAST(id AS VARCHAR) IN (SELECT trim(id, ' ') FROM user_staged WHERE id IS NOT NULL) THEN 'clean'
    WHEN CAST(id AS VARCHAR) IN (SELECT trim(id, ' ') FROM user_raw WHERE id IS NOT NULL) THEN 'standardize'
    ELSE 'extract' END AS lost_at
FROM user_source
WHERE CAST(id AS VARCHAR) NOT IN (SELECT id FROM user_target WHERE id IS NOT NULL)
