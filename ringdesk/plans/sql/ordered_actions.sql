-- uses: activity_parsed
SELECT call_taker_id AS agent_id, call_taker_station_id AS station_id,
    timestamp_parsed AS action_time, action_type,
    lead(action_type) OVER seat AS next_action,
    lead(timestamp_parsed) OVER seat AS next_time,
    lag(action_type) OVER seat AS previous_action
FROM activity_parsed
WHERE timestamp_parsed IS NOT NULL
WINDOW seat AS (
    PARTITION BY call_taker_id, call_taker_station_id
    ORDER BY timestamp_parsed,
        CASE action_type WHEN 'login' THEN 0 WHEN 'logout' THEN 1 ELSE 2 END,
        action_type NULLS LAST
)
