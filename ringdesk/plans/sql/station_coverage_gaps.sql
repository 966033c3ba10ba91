-- uses: session_spans, calls_cleaned
WITH gaps AS (
    SELECT a.station_id, a.logout_time AS gap_start, min(b.login_time) AS gap_end
    FROM session_spans a
    JOIN session_spans b ON a.station_id = b.station_id AND b.until > a.logout_time
    GROUP BY ALL
    HAVING gap_end > gap_start
)
SELECT g.*, date_diff('second', gap_start, gap_end) AS gap_seconds,
    count(c.pickup_timestamp) AS calls_in_gap
FROM gaps g
LEFT JOIN calls_cleaned c ON c.call_taker_station_id = g.station_id
    AND gap_start <= c.pickup_timestamp AND c.pickup_timestamp < gap_end
GROUP BY ALL
