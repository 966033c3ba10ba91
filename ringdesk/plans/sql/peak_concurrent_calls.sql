-- uses: centre_calls
WITH talks AS (
    SELECT row_number() OVER () AS n, *,
        pickup_timestamp + to_seconds(call_duration_seconds) AS until
    FROM centre_calls
    WHERE call_duration_seconds > 0
),
counted AS (
    SELECT a.n, a.centre_id, a.pickup_date, a.pickup_timestamp, count(*) AS running
    FROM talks a
    JOIN talks b ON a.centre_id = b.centre_id
        AND b.pickup_timestamp <= a.pickup_timestamp AND a.pickup_timestamp < b.until
    GROUP BY ALL
)
SELECT centre_id, pickup_date, count(*) AS calls, max(running) AS peak_calls,
    first(pickup_timestamp ORDER BY running DESC, pickup_timestamp) AS peak_time
FROM counted
GROUP BY ALL
