-- uses: calls_cleaned
WITH paused AS (
    SELECT call_taker_station_id AS station_id, pickup_timestamp, call_duration_seconds,
        pickup_timestamp + to_seconds(call_duration_seconds) AS until,
        date_diff('second', max(until) OVER (
            PARTITION BY station_id ORDER BY pickup_timestamp
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ), pickup_timestamp) AS pause
    FROM calls_cleaned
    WHERE call_duration_seconds >= 0
),
numbered AS (
    SELECT *, count(*) FILTER (pause >= 60)
        OVER (PARTITION BY station_id ORDER BY pickup_timestamp) AS spell
    FROM paused
)
SELECT station_id, min(pickup_timestamp) AS spell_start, max(until) AS spell_end, count(*) AS calls,
    sum(call_duration_seconds)::BIGINT AS talk_seconds
FROM numbered
GROUP BY station_id, spell
