-- uses: agent_performance
SELECT agent_id, total_calls, total_handle_time / 3600 AS total_handle_time_hr,
    avg_wait_time / 3600 AS avg_wait_time_hr,
    calls_per_hour, absolute_productivity, rank_aps
FROM agent_performance
