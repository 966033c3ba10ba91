-- uses: calls_cleaned, duty_stretches
WITH hours AS (
    SELECT date_trunc('hour', pickup_timestamp) AS hour_start,
        hour_start + INTERVAL 1 HOUR AS hour_end, count(*) AS calls
    FROM calls_cleaned
    WHERE pickup_timestamp IS NOT NULL
    GROUP BY 1
),
spans AS (
    SELECT 'duty' AS kind, since, until FROM duty_stretches
    UNION ALL
    SELECT 'talk', pickup_timestamp, pickup_timestamp + to_seconds(call_duration_seconds)
    FROM calls_cleaned
    WHERE call_duration_seconds > 0
),
parts AS (
    SELECT hour_start, calls, kind,
        date_diff('second', greatest(since, hour_start), least(until, hour_end)) AS seconds
    FROM hours LEFT JOIN spans ON since < hour_end AND until > hour_start
)
SELECT hour_start, calls, sum(if(kind = 'talk', seconds, 0))::BIGINT AS talk_seconds,
    sum(if(kind = 'duty', seconds, 0))::BIGINT AS agent_seconds,
    talk_seconds / nullif(agent_seconds, 0) AS occupancy
FROM parts
GROUP BY hour_start, calls
