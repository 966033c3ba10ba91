-- uses: centre_calls
WITH waits AS (SELECT row_number() OVER () AS n, * FROM centre_calls WHERE wait_time_seconds >= 0),
queued AS (
    SELECT a.n, a.centre_id, a.wait_time_seconds, count(b.n) AS queue_depth
    FROM waits a
    LEFT JOIN waits b ON a.centre_id = b.centre_id
        AND b.ring_timestamp < a.ring_timestamp AND a.ring_timestamp < b.pickup_timestamp
    GROUP BY ALL
)
SELECT centre_id, queue_depth, count(*) AS calls, avg(wait_time_seconds) AS avg_wait_time,
    max(wait_time_seconds) AS max_wait_time
FROM queued
GROUP BY ALL
