-- uses: agent_performance
SELECT board,
    row_number() OVER (PARTITION BY board ORDER BY round(score, 12) DESC, agent_id)::INT AS place,
    agent_id, score, total_calls
FROM agent_performance
UNPIVOT (score FOR board IN (absolute_productivity AS absolute, composite_score AS composite))
QUALIFY place <= 50
