-- uses: ordered_actions, sessions_invalid
SELECT agent_id, station_id, action_time, action_type
FROM ordered_actions a
WHERE NOT EXISTS (
    SELECT 1 FROM sessions_invalid i
    WHERE i.agent_id = a.agent_id AND i.station_id = a.station_id
        AND a.action_time IN (i.login_time, i.logout_time)
)
