-- uses: assigned_calls, sessions_at_pickup
SELECT call_id, ring_timestamp_unix, pick_up_timestamp_unix, call_end_timestamp, latitude,
    longitude, call_taker_station_id, agent_id, ring_timestamp, pickup_timestamp,
    call_duration_seconds, coalesce(sessions, 0) AS total_number_of_agents
FROM assigned_calls LEFT JOIN sessions_at_pickup USING (pickup_timestamp)
