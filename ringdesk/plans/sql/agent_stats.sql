-- uses: assigned_calls
SELECT agent_id, count(call_id) AS total_calls,
    sum(call_duration_seconds)::BIGINT AS total_handle_time,
    avg(call_duration_seconds) AS avg_handle_time, avg(wait_time_seconds) AS avg_wait_time
FROM assigned_calls
WHERE agent_id IS NOT NULL
GROUP BY agent_id
