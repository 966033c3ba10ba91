-- uses: session_spans
SELECT a.station_id, a.agent_id AS first_agent, a.login_time AS first_login,
    b.agent_id AS second_agent, b.login_time AS second_login,
    least(a.logout_time, b.logout_time) AS overlap_end,
    date_diff('second', b.login_time, overlap_end) AS overlap_seconds
FROM session_spans a
JOIN session_spans b ON a.station_id = b.station_id
    AND a.login_time < b.until AND b.login_time < a.until
WHERE a.agent_id IS NOT NULL AND b.agent_id IS NOT NULL
    AND (a.login_time, a.agent_id) < (b.login_time, b.agent_id)
