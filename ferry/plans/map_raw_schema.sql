-- Raw rows selected, renamed and ordered by the mapping list.
SELECT id, username AS user_name, email AS "Email", age, city, country, status, phone,
       created_date, last_login, created_at, last_modified
FROM user_raw
