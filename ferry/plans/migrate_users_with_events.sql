-- Distinct events, with whether they refer to nobody or to a migrated user.
SELECT DISTINCT event_id, ts, user_id, event_type, value, props,
       user_id IS NULL OR user_id IN (SELECT id FROM user_source WHERE id IS NOT NULL AND coalesce(trim(username, ' '), '') <> '') AS loaded
FROM events
