-- uses: calls_cleaned, session_spans
SELECT p.pickup_timestamp, count(s.agent_id) AS sessions
FROM (SELECT DISTINCT pickup_timestamp FROM calls_cleaned) p
JOIN session_spans s ON s.login_time <= p.pickup_timestamp AND p.pickup_timestamp < s.until
GROUP BY ALL
