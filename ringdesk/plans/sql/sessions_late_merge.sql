-- uses: both_activities as agent_activity, sessions_built
SELECT agent_id.id AS agent_id, station_id, login_time,
    max(logout_time) FILTER (s.agent_id.side = 'old') AS old_logout_time,
    max(logout_time) FILTER (s.agent_id.side = 'new') AS new_logout_time,
    CASE
        WHEN bool_and(s.agent_id.side = 'new') THEN 'inserted'
        WHEN bool_and(s.agent_id.side = 'old') THEN 'deleted'
        WHEN old_logout_time IS DISTINCT FROM new_logout_time THEN 'updated'
        ELSE 'unchanged'
    END AS change_kind
FROM sessions_built s
GROUP BY 1, 2, 3
