-- uses: calls_cleaned
SELECT call_id, wait_time_seconds FROM calls_cleaned
