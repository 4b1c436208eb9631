-- Accounts grouped by shared phone link key; component_id is the smallest id of the group.
WITH k AS (
    SELECT id, regexp_replace(regexp_replace(phone, ' ext\..*$', ''), '[^0-9]', '', 'g') AS digits FROM user_source
), l AS (
    SELECT id, CASE WHEN length(digits) >= 9 THEN right(digits, 9) END AS link FROM k
)
SELECT id, CASE WHEN link IS NULL THEN id ELSE min(id) OVER (PARTITION BY link) END AS component_id FROM l
