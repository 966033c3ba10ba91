-- uses: call_session_matches
SELECT * EXCLUDE (login_time)
FROM call_session_matches
WHERE call_taker_station_id IN (SELECT call_taker_station_id FROM agent_activity)
