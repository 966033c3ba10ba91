-- uses: centre_calls
SELECT centre_id, window_start, count(*) AS calls,
    count(*) FILTER (wait_time_seconds > 15) AS slow_calls, max(wait_time_seconds) AS max_wait_time
FROM (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, ring_timestamp) - to_minutes(unnest([0, 15, 30, 45]))
        AS window_start
    FROM centre_calls
    WHERE wait_time_seconds IS NOT NULL
)
GROUP BY ALL
HAVING calls >= 10 AND 5 * slow_calls > calls
