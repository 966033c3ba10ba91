-- uses: distinct_activity as agent_activity, activity_parsed, ordered_actions
WITH all_rows AS (
    SELECT *, true AS readable FROM ordered_actions
    UNION ALL BY NAME
    SELECT call_taker_id AS agent_id, false AS readable
    FROM activity_parsed
    WHERE timestamp_parsed IS NULL
)
SELECT agent_id,
    count(*) FILTER (NOT readable) AS unreadable,
    count(*) FILTER (action_type = 'login') AS logins,
    count(*) FILTER (action_type = 'login' AND next_action = 'logout') AS paired,
    count(*) FILTER (action_type = 'login' AND next_action = 'login') AS missing_logout,
    count(*) FILTER (action_type = 'login' AND next_time IS NOT NULL
        AND coalesce(next_action, '') NOT IN ('login', 'logout')) AS interrupted,
    count(*) FILTER (action_type = 'login' AND next_time IS NULL) AS still_open,
    count(*) FILTER (action_type = 'logout' AND previous_action IS DISTINCT FROM 'login')
        AS orphan_logouts,
    count(*) FILTER (readable AND coalesce(action_type, '') NOT IN ('login', 'logout'))
        AS other_actions
FROM all_rows
GROUP BY agent_id
