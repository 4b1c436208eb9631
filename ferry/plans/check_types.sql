-- Raw text values not valid for the source's declared INT, DATE or TIMESTAMP types.
WITH v AS (
    SELECT 'id' AS column_name, 'INT' AS declared_type, id AS value FROM user_raw
    UNION ALL SELECT 'age', 'INT', age FROM user_raw
    UNION ALL SELECT 'created_date', 'DATE', created_date FROM user_raw
    UNION ALL SELECT 'last_login', 'TIMESTAMP', last_login FROM user_raw
    UNION ALL SELECT 'created_at', 'TIMESTAMP', created_at FROM user_raw
    UNION ALL SELECT 'last_modified', 'TIMESTAMP', last_modified FROM user_raw
), checked AS (
    SELECT column_name, declared_type, value,
           CASE declared_type
               WHEN 'INT' THEN regexp_full_match(value, '[ \t]*[+-]?[0-9]+[ \t]*')
                               AND try_cast(trim(value, E' \t') AS BIGINT) IS NOT NULL
               WHEN 'DATE' THEN regexp_full_match(value, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                                AND try_strptime(value, '%Y-%m-%d') IS NOT NULL
               ELSE regexp_full_match(value, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z')
                    AND try_strptime(value, '%Y-%m-%dT%H:%M:%S.%gZ') IS NOT NULL
           END AS ok
    FROM v
)
SELECT column_name, declared_type, CAST(count(*) FILTER (WHERE value IS NOT NULL AND NOT ok) AS BIGINT) AS n_invalid
FROM checked
GROUP BY column_name, declared_type
