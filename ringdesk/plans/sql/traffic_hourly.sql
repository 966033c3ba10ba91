-- uses: calls_enriched
SELECT date_trunc('hour', pickup_timestamp) AS period_start, pickup_timestamp::DATE AS pickup_date,
    hour(pickup_timestamp)::INT AS pickup_hour, count(call_id) AS call_count,
    avg(call_duration_seconds) AS avg_handle_time, avg(total_number_of_agents) AS avg_agents,
    call_count / 3600 * avg_handle_time / nullif(avg_agents, 0) AS erlangs
FROM calls_enriched
GROUP BY 1, 2, 3
