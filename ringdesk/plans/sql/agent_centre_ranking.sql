-- uses: assigned_calls
WITH scored AS (
    SELECT centre_id, agent_id, count(call_id) AS total_calls,
        total_calls / nullif(sum(call_duration_seconds), 0) / nullif(1 + avg(wait_time_seconds), 0)
            AS productivity_index
    FROM assigned_calls JOIN stations ON station_id = call_taker_station_id
    WHERE agent_id IS NOT NULL AND centre_id IS NOT NULL
    GROUP BY centre_id, agent_id
),
rescaled AS (
    SELECT *, (productivity_index - min(productivity_index) OVER centre)
        / nullif(max(productivity_index) OVER centre - min(productivity_index) OVER centre, 0)
        AS productivity_index_norm
    FROM scored
    WINDOW centre AS (PARTITION BY centre_id)
)
SELECT *,
    rank() OVER (centre ORDER BY round(productivity_index_norm, 12) DESC NULLS LAST)::INT
        AS centre_rank,
    count(*) OVER centre AS centre_agents
FROM rescaled
WINDOW centre AS (PARTITION BY centre_id)
