-- uses: calls_enriched
SELECT pickup_timestamp::DATE::TIMESTAMP AS period_start, pickup_timestamp::DATE AS pickup_date,
    count(call_id) AS call_count,
    avg(call_duration_seconds) AS avg_handle_time, avg(total_number_of_agents) AS avg_agents,
    call_count / 86400 * avg_handle_time / nullif(avg_agents, 0) AS erlangs
FROM calls_enriched
GROUP BY 1, 2
