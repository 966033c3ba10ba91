-- uses: current_calls as call_log, calls_cleaned
SELECT call_taker_station_id AS station_id, date_trunc('hour', pickup_timestamp) AS hour_start,
    count(*) AS call_count, sum(call_duration_seconds)::BIGINT AS handle_seconds,
    avg(call_duration_seconds) AS avg_handle_time
FROM calls_cleaned
WHERE pickup_timestamp IS NOT NULL
GROUP BY ALL
