-- uses: ordered_actions, sessions_synthetic_logouts
SELECT agent_id, station_id, action_time, action_type, 'logged' AS origin FROM ordered_actions
UNION ALL
SELECT * FROM sessions_synthetic_logouts
