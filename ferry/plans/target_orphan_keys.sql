-- Target ids equal to the decimal text of no source id.
SELECT id FROM user_target t
WHERE NOT EXISTS (SELECT 1 FROM user_source s WHERE CAST(s.id AS VARCHAR) = t.id)
