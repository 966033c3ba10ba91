-- uses: assigned_calls, stationless_calls
SELECT call_id, ring_timestamp_unix, pick_up_timestamp_unix, call_end_timestamp,
    call_taker_station_id, agent_id, reason
FROM (
    SELECT *, 'no_agent' AS reason FROM assigned_calls WHERE agent_id IS NULL
    UNION ALL BY NAME
    SELECT *, 'no_station' AS reason FROM stationless_calls
)
