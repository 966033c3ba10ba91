-- uses: assigned_calls
SELECT call_id, call_taker_station_id, pickup_timestamp, agent_id FROM assigned_calls
