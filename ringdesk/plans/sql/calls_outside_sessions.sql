-- uses: assigned_calls, sessions_built
SELECT call_id, ring_timestamp, pickup_timestamp, call_end_timestamp, call_taker_station_id,
    agent_id
FROM assigned_calls
WHERE agent_id IS NULL AND call_taker_station_id IN (SELECT station_id FROM sessions_built)
