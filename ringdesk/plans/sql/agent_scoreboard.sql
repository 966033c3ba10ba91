-- uses: agent_performance
SELECT agent_id, total_calls, total_handle_time, avg_wait_time, absolute_productivity,
    composite_score, rank_composite
FROM agent_performance
