-- uses: calls_cleaned, session_spans
SELECT call_id, call_taker_station_id, pickup_timestamp,
    count(agent_id) OVER (PARTITION BY n) AS candidates, agent_id, login_time,
    coalesce(pickup_timestamp + to_seconds(call_duration_seconds) > logout_time, false)
        AS ran_past_logout
FROM (SELECT row_number() OVER () AS n, * FROM calls_cleaned)
LEFT JOIN (SELECT * FROM session_spans WHERE agent_id IS NOT NULL)
    ON station_id = call_taker_station_id
    AND login_time <= pickup_timestamp AND pickup_timestamp < until
QUALIFY row_number() OVER (PARTITION BY n ORDER BY login_time DESC, agent_id) = 1
