-- uses: agent_performance
SELECT agent_id, total_handle_time / 3600 AS total_handle_time_hr,
    avg_wait_time / 3600 AS avg_wait_time_hr,
    calls_per_hour, inv_handle_time, inv_wait_time, composite_score, rank_composite
FROM agent_performance
