-- uses: calls_outside_sessions, sessions_built
WITH calls AS (
    SELECT row_number() OVER () AS n, *
    FROM calls_outside_sessions
    WHERE pickup_timestamp IS NOT NULL
)
SELECT call_id, call_taker_station_id, pickup_timestamp, s.agent_id AS nearest_agent_id,
    CASE
        WHEN logout_time <= pickup_timestamp THEN 'after_logout'
        WHEN login_time > pickup_timestamp THEN 'before_login'
    END AS side,
    if(side = 'after_logout', date_diff('second', logout_time, pickup_timestamp),
        date_diff('second', pickup_timestamp, login_time)) AS distance_seconds
FROM calls c
LEFT JOIN (SELECT * FROM sessions_built WHERE agent_id IS NOT NULL) s
    ON s.station_id = c.call_taker_station_id
    AND (logout_time <= pickup_timestamp OR login_time > pickup_timestamp)
QUALIFY row_number() OVER (PARTITION BY n ORDER BY distance_seconds, side, s.agent_id) = 1
