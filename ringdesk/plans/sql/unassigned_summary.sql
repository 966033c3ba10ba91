-- uses: assigned_calls, stationless_calls, calls_outside_sessions
WITH scopes AS (
    SELECT 'job' AS scope, 0::BIGINT AS stationless
    UNION ALL SELECT 'with_null_stations', count(*) FROM stationless_calls
)
SELECT scope,
    (SELECT count(*) FROM assigned_calls) + stationless AS total_calls,
    (SELECT count(agent_id) FROM assigned_calls) AS assigned_calls,
    (SELECT count(*) FROM assigned_calls WHERE agent_id IS NULL) + stationless AS unassigned_calls,
    stationless AS null_station_calls,
    (SELECT count(*) FROM assigned_calls WHERE agent_id IS NULL) AS station_without_agent,
    (SELECT count(*) FROM calls_outside_sessions) AS outside_sessions
FROM scopes
