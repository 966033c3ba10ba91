-- uses: timed_calls
WITH calls AS MATERIALIZED (
    SELECT row_number() OVER () AS n, *, epoch(ring_timestamp)::BIGINT AS ring
    FROM timed_calls
    WHERE located AND ring_timestamp IS NOT NULL AND call_id IS NOT NULL
),
retries AS (
    SELECT a.n, b.call_id AS retry_call_id, b.ring - a.ring AS retry_after_seconds
    FROM calls a JOIN calls b ON b.ring BETWEEN a.ring + 1 AND a.ring + 600
    WHERE a.pick_up_timestamp_unix IS NULL AND b.pick_up_timestamp_unix IS NOT NULL
        AND 2 * 6371000 * asin(least(1, sqrt(sin(radians(b.latitude - a.latitude) / 2) ^ 2
            + cos(radians(a.latitude)) * cos(radians(b.latitude))
            * sin(radians(b.longitude - a.longitude) / 2) ^ 2))) <= 100
    QUALIFY row_number() OVER (PARTITION BY a.n ORDER BY b.ring, b.call_id) = 1
)
SELECT call_id, ring_timestamp, latitude, longitude, retry_call_id, retry_after_seconds
FROM calls LEFT JOIN retries USING (n)
WHERE pick_up_timestamp_unix IS NULL
