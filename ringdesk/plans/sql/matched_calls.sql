-- uses: call_session_matches
SELECT call_id, call_taker_station_id, pickup_timestamp, agent_id, login_time
FROM call_session_matches
