-- uses: calls_cleaned, session_spans
SELECT c.*, s.agent_id, s.login_time
FROM calls_cleaned c
LEFT JOIN session_spans s ON s.station_id = c.call_taker_station_id
    AND s.login_time <= c.pickup_timestamp AND c.pickup_timestamp < s.until
