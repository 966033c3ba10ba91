-- uses: traffic_hourly
SELECT period_start AS hour_start, call_count, avg_handle_time, avg_agents, erlangs
FROM traffic_hourly
WHERE period_start IS NOT NULL
