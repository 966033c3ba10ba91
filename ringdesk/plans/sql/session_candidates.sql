-- uses: ordered_actions
SELECT agent_id, station_id, action_time AS login_time,
    CASE next_action
        WHEN 'logout' THEN next_time
        WHEN 'login' THEN next_time - INTERVAL 1 SECOND
    END AS logout_time,
    next_action
FROM ordered_actions
WHERE action_type = 'login'
