-- uses: centre_calls
WITH calendar AS (
    SELECT centre_id,
        unnest(range(TIMESTAMP '2025-09-01', TIMESTAMP '2025-09-29', INTERVAL 1 HOUR)) AS hour_start
    FROM (SELECT DISTINCT centre_id FROM stations WHERE centre_id IS NOT NULL)
),
hours AS (
    SELECT h.centre_id, hour_start, count(pickup_timestamp) AS calls,
        sum(greatest(call_duration_seconds, 0)) / 3600 AS offered_erlangs
    FROM calendar h
    LEFT JOIN centre_calls c ON c.centre_id = h.centre_id
        AND date_trunc('hour', pickup_timestamp) = hour_start
    GROUP BY ALL
)
SELECT *, avg(calls) OVER (centre ROWS 23 PRECEDING) AS calls_mean_24h,
    lag(calls, 168) OVER centre AS calls_week_before
FROM hours
WINDOW centre AS (PARTITION BY centre_id ORDER BY hour_start)
