-- uses: assigned_calls, duty_stretches
WITH talks AS (
    SELECT agent_id, pickup_timestamp AS since, since + to_seconds(call_duration_seconds) AS until
    FROM (SELECT DISTINCT * FROM assigned_calls)
    WHERE agent_id IS NOT NULL AND call_duration_seconds > 0
),
pieces AS (
    SELECT agent_id, since, lead(since) OVER (PARTITION BY agent_id ORDER BY since) AS until
    FROM (SELECT agent_id, since FROM talks UNION SELECT agent_id, until FROM talks)
),
spans AS (
    SELECT p.*, count(*) AS running
    FROM pieces p
    JOIN talks t ON t.agent_id = p.agent_id AND t.since <= p.since AND p.since < t.until
    GROUP BY ALL
    UNION ALL SELECT *, 0 FROM duty_stretches
),
days AS (SELECT agent_id, since::DATE AS work_date, count(*) AS calls FROM talks GROUP BY ALL),
parts AS (
    SELECT d.*, running,
        date_diff('second', greatest(since, work_date), least(until, work_date + 1)) AS seconds
    FROM days d
    JOIN spans s ON s.agent_id = d.agent_id AND since < work_date + 1 AND until > work_date
)
SELECT agent_id, work_date, calls, sum(if(running >= 1, seconds, 0))::BIGINT AS busy_seconds,
    sum(if(running >= 2, seconds, 0))::BIGINT AS juggling_seconds,
    sum(if(running = 0, seconds, 0))::BIGINT AS duty_seconds,
    busy_seconds / duty_seconds AS occupancy
FROM parts
GROUP BY agent_id, work_date, calls
