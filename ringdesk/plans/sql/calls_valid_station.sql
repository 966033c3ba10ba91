SELECT *
FROM call_log
WHERE call_taker_station_id IS NULL
    OR call_taker_station_id IN (SELECT call_taker_station_id FROM agent_activity)
