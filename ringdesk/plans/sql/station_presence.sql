-- uses: activity_parsed
WITH latest AS (
    SELECT call_taker_id AS agent_id, call_taker_station_id AS station_id, timestamp_parsed,
        action_type = 'login' AS present
    FROM activity_parsed
    WHERE agent_id IS NOT NULL AND station_id IS NOT NULL AND timestamp_parsed IS NOT NULL
        AND action_type IN ('login', 'logout')
    QUALIFY row_number() OVER (
        PARTITION BY agent_id, station_id ORDER BY timestamp_parsed DESC, present
    ) = 1
)
SELECT station_id, count(*) FILTER (present) AS agents_present,
    first(agent_id ORDER BY timestamp_parsed DESC, agent_id) FILTER (present) AS current_agent_id,
    max(timestamp_parsed) FILTER (present) AS present_since,
    max(timestamp_parsed) AS last_action_time
FROM latest
GROUP BY station_id
