-- uses: calls_enriched
SELECT pickup_timestamp::DATE AS pickup_date, count(*) AS row_count,
    count(agent_id) AS assigned_rows, count(DISTINCT call_id) AS distinct_calls,
    coalesce(sum(call_duration_seconds), 0)::BIGINT AS duration_sum,
    sum(total_number_of_agents)::BIGINT AS agents_sum
FROM calls_enriched
GROUP BY 1
