-- Source rows each successful run delivers: start < last_modified <= end.
SELECT r.run_id, s.id, timezone('UTC', s.last_modified) AS last_modified
FROM extract_runs r JOIN user_source s
  ON s.last_modified > r.window_start AND s.last_modified <= r.window_end
WHERE r.status = 'SUCCEEDED'
