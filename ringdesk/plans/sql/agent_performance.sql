-- uses: agent_stats
WITH scored AS (
    SELECT *,
        total_calls / nullif(total_handle_time, 0) / nullif(1 + avg_wait_time, 0)
            AS productivity_index,
        total_calls / nullif(total_handle_time / 3600, 0) AS calls_per_hour,
        calls_per_hour / nullif(1 + avg_wait_time / 3600, 0) AS absolute_productivity,
        1 / nullif(total_handle_time / 3600, 0) AS inv_handle_time,
        1 / nullif(1 + avg_wait_time / 3600, 0) AS inv_wait_time,
        0.5 * calls_per_hour + 0.3 * inv_handle_time + 0.2 * inv_wait_time AS composite_score
    FROM agent_stats
),
rescaled AS (
    SELECT *, (productivity_index - min(productivity_index) OVER ())
        / nullif(max(productivity_index) OVER () - min(productivity_index) OVER (), 0)
        AS productivity_index_norm
    FROM scored
)
SELECT agent_id, total_calls, total_handle_time, avg_handle_time, avg_wait_time,
    productivity_index, productivity_index_norm,
    rank() OVER (ORDER BY round(productivity_index_norm, 12) DESC NULLS LAST)::INT AS rank_nrpi,
    calls_per_hour, absolute_productivity,
    rank() OVER (ORDER BY round(absolute_productivity, 12) DESC NULLS LAST)::INT AS rank_aps,
    inv_handle_time, inv_wait_time, composite_score,
    rank() OVER (ORDER BY round(composite_score, 12) DESC NULLS LAST)::INT AS rank_composite
FROM rescaled
