-- Delivered files against the sender's row counts.
WITH got AS (SELECT file_name, count(*) AS n FROM user_raw GROUP BY file_name)
SELECT coalesce(m.file_name, got.file_name) AS file_name, m.n_rows AS expected_rows, coalesce(n, 0) AS delivered_rows,
       CASE WHEN m.file_name IS NULL THEN 'unannounced' WHEN n = m.n_rows OR (n IS NULL AND m.n_rows = 0) THEN 'complete'
            WHEN n IS NULL THEN 'missing' WHEN n < m.n_rows THEN 'short' ELSE 'over' END AS status
FROM delivery_manifest m FULL JOIN got ON got.file_name = m.file_name
