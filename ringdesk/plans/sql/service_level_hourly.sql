-- uses: timed_calls
SELECT date_trunc('hour', ring_timestamp) AS hour_start, count(*) AS offered,
    count(*) - count(pickup_timestamp) AS unanswered,
    count(*) FILTER (wait_time_seconds <= 15) AS answered_in_time,
    answered_in_time / offered AS service_level,
    avg(if(wait_time_seconds < 0, 0, wait_time_seconds)) AS avg_wait_time,
    max(if(wait_time_seconds < 0, 0, wait_time_seconds)) AS max_wait_time
FROM timed_calls
WHERE ring_timestamp IS NOT NULL
GROUP BY 1
