-- All pairs of accounts in one city whose name shingle sets have Jaccard >= 0.8 (brute force).
WITH n AS (
    SELECT id, city, regexp_replace(lower(trim(username, ' ')), '[0-9]', '', 'g') AS name
    FROM user_source WHERE city IS NOT NULL
), s AS (
    SELECT id, city, list_distinct([substring(name, i, 3) FOR i IN range(1, length(name) - 1)]) AS sh
    FROM n WHERE length(name) >= 3
), p AS (
    SELECT a.id AS id_a, b.id AS id_b,
           len(list_intersect(a.sh, b.sh)) / len(list_distinct(list_concat(a.sh, b.sh))) AS similarity
    FROM s a JOIN s b ON a.city = b.city AND a.id < b.id
)
SELECT id_a, id_b, CAST(similarity AS DOUBLE) AS similarity FROM p WHERE similarity >= 0.8
