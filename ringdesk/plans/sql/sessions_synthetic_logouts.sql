-- uses: session_candidates
SELECT agent_id, station_id, logout_time AS action_time, 'logout' AS action_type,
    if(next_action IS NULL, 'open_end', 'missing_logout') AS origin
FROM session_candidates
WHERE next_action = 'login' OR next_action IS NULL
