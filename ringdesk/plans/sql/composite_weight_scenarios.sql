-- uses: agent_performance
WITH first_weight AS (
    SELECT *, unnest(range(1, 9)) AS w1 FROM agent_performance WHERE composite_score IS NOT NULL
),
weighted AS (SELECT *, unnest(range(1, 10 - w1)) AS w2 FROM first_weight),
ranked AS (
    SELECT agent_id, rank_composite, rank() OVER (
        PARTITION BY w1, w2
        ORDER BY round(w1 / 10 * calls_per_hour + w2 / 10 * inv_handle_time
            + (10 - w1 - w2) / 10 * inv_wait_time, 12) DESC
    )::INT AS place
    FROM weighted
)
SELECT agent_id, rank_composite AS default_rank, min(place) AS best_rank, max(place) AS worst_rank,
    avg(place) AS mean_rank, count(*) FILTER (place <= 10)::INT AS top_ten_count
FROM ranked
GROUP BY ALL
