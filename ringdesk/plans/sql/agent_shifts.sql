-- uses: sessions_built
WITH paused AS (
    SELECT *, date_diff('second', max(logout_time) OVER (
        PARTITION BY agent_id ORDER BY login_time, station_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), login_time) AS pause
    FROM sessions_built
    WHERE agent_id IS NOT NULL AND logout_time IS NOT NULL
),
numbered AS (
    SELECT *,
        count(*) FILTER (pause > 3600) OVER (PARTITION BY agent_id ORDER BY login_time) AS shift
    FROM paused
),
shifts AS (
    SELECT agent_id, min(login_time) AS shift_start, max(logout_time) AS shift_end,
        count(*) AS session_count, count(DISTINCT station_id) AS station_count,
        count(*) FILTER (pause BETWEEN 1 AND 3600) AS breaks,
        coalesce(sum(pause) FILTER (pause BETWEEN 1 AND 3600), 0)::BIGINT AS break_seconds
    FROM numbered
    GROUP BY agent_id, shift
)
SELECT * EXCLUDE (breaks, break_seconds),
    date_diff('second', shift_start, shift_end) - break_seconds AS duty_seconds,
    breaks, break_seconds
FROM shifts
