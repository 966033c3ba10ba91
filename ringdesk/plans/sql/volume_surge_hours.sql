-- uses: centre_hourly_series
SELECT s.centre_id, s.hour_start, s.calls, median(h.calls)::BIGINT AS usual_calls,
    mad(h.calls)::BIGINT AS deviation,
    (s.calls - usual_calls) / greatest(deviation, 1) AS surge_score
FROM centre_hourly_series s
JOIN centre_hourly_series h ON h.centre_id = s.centre_id AND hour(h.hour_start) = hour(s.hour_start)
    AND h.hour_start >= s.hour_start - INTERVAL 7 DAY AND h.hour_start < s.hour_start
GROUP BY 1, 2, 3
HAVING count(*) = 7 AND surge_score >= 6
