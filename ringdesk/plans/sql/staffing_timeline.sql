-- uses: session_spans
WITH staffed AS (SELECT * FROM session_spans WHERE agent_id IS NOT NULL),
changes AS (
    SELECT login_time AS change_time FROM staffed
    UNION SELECT logout_time FROM staffed WHERE logout_time IS NOT NULL
)
SELECT change_time, count(agent_id) AS active_sessions, count(DISTINCT agent_id) AS active_agents,
    lead(change_time) OVER (ORDER BY change_time) AS next_change
FROM changes LEFT JOIN staffed ON login_time <= change_time AND change_time < until
GROUP BY change_time
