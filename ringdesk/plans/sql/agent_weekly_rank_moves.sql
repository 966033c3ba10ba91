-- uses: assigned_calls
WITH scored AS (
    SELECT date_trunc('week', pickup_timestamp)::DATE AS week_start, agent_id,
        count(call_id) AS total_calls,
        total_calls / nullif(sum(call_duration_seconds) / 3600, 0)
            / nullif(1 + avg(wait_time_seconds) / 3600, 0) AS absolute_productivity
    FROM assigned_calls
    WHERE agent_id IS NOT NULL
    GROUP BY 1, 2
),
ranked AS (
    SELECT *, rank() OVER (
        PARTITION BY week_start ORDER BY round(absolute_productivity, 12) DESC NULLS LAST
    )::INT AS week_rank
    FROM scored
)
SELECT w.*, p.week_rank AS previous_rank, p.week_rank - w.week_rank AS places_gained
FROM ranked w LEFT JOIN ranked p ON p.agent_id = w.agent_id AND p.week_start = w.week_start - 7
