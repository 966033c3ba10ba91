-- uses: timed_calls
WITH rings AS (
    SELECT DISTINCT latitude, longitude, ring_timestamp
    FROM timed_calls
    WHERE located AND ring_timestamp IS NOT NULL
),
counted AS (
    SELECT *, count(*) OVER (
        PARTITION BY latitude, longitude ORDER BY ring_timestamp
        RANGE INTERVAL 86399 SECOND PRECEDING
    ) AS recent
    FROM rings
)
SELECT latitude, longitude, count(*) AS calls, count(DISTINCT ring_timestamp::DATE) AS active_days,
    max(recent) AS most_in_24h,
    first(ring_timestamp ORDER BY recent DESC, ring_timestamp) AS reached_at
FROM counted
GROUP BY ALL
HAVING most_in_24h >= 3
