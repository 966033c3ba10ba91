-- uses: timed_calls
WITH cells AS (
    SELECT floor(latitude * 100)::INT AS cell_y, floor(longitude * 100)::INT AS cell_x,
        count(*) AS calls, count(*) - count(pick_up_timestamp_unix) AS unanswered
    FROM timed_calls
    WHERE located
    GROUP BY ALL
)
SELECT c.*, sum(n.calls)::BIGINT AS area_calls, count(*) FILTER (n.calls >= c.calls) = 1 AS is_peak
FROM cells c
JOIN cells n ON n.cell_y BETWEEN c.cell_y - 1 AND c.cell_y + 1
    AND n.cell_x BETWEEN c.cell_x - 1 AND c.cell_x + 1
GROUP BY ALL
