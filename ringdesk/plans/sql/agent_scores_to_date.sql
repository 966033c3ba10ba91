-- uses: assigned_calls
SELECT DISTINCT agent_id, pickup_timestamp::DATE AS score_date,
    count(call_id) OVER (PARTITION BY agent_id, score_date) AS day_calls,
    count(call_id) OVER so_far AS total_calls,
    (sum(call_duration_seconds) OVER so_far)::BIGINT AS total_handle_time,
    avg(wait_time_seconds) OVER so_far AS avg_wait_time,
    (0.5 * total_calls + 0.3) / nullif(total_handle_time / 3600, 0)
        + 0.2 / nullif(1 + avg_wait_time / 3600, 0) AS composite_score
FROM assigned_calls
WHERE agent_id IS NOT NULL
WINDOW so_far AS (PARTITION BY agent_id ORDER BY pickup_timestamp::DATE)
