-- uses: calls_cleaned, session_spans
WITH hours AS (
    SELECT call_taker_station_id AS station_id, date_trunc('hour', pickup_timestamp) AS hour_start,
        hour_start + INTERVAL 1 HOUR AS hour_end, sum(call_duration_seconds) AS talk
    FROM calls_cleaned
    WHERE call_duration_seconds > 0
    GROUP BY 1, 2
),
overloaded AS (
    SELECT h.station_id, hour_start, talk,
        sum(if(agent_id IS NULL, 0,
            date_diff('second', greatest(login_time, hour_start), least(until, hour_end))))
            AS capacity
    FROM hours h
    LEFT JOIN session_spans s ON s.station_id = h.station_id
        AND login_time < hour_end AND until > hour_start
    GROUP BY ALL
    HAVING talk > capacity
),
numbered AS (
    SELECT *, hour_start
        - to_hours(row_number() OVER (PARTITION BY station_id ORDER BY hour_start)) AS episode
    FROM overloaded
)
SELECT station_id, min(hour_start) AS episode_start, count(*) AS hour_count,
    sum(talk)::BIGINT AS work_seconds, sum(capacity)::BIGINT AS capacity_seconds,
    work_seconds / nullif(capacity_seconds, 0) AS erlangs_per_agent
FROM numbered
GROUP BY station_id, episode
