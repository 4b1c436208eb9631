-- Windows with no successful run: attempts and the status of the latest-started run.
SELECT timezone('UTC', window_start) AS window_start, timezone('UTC', window_end) AS window_end,
       CAST(count(*) AS BIGINT) AS attempts, arg_max(status, (started_at, run_id)) AS last_status
FROM extract_runs
GROUP BY window_start, window_end
HAVING count(*) FILTER (WHERE status = 'SUCCEEDED') = 0
