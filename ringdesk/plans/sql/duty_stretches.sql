-- uses: session_spans
-- The part of each session that no earlier session of its agent has covered.
SELECT agent_id,
    greatest(login_time, max(until) OVER (
        PARTITION BY agent_id ORDER BY login_time, station_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )) AS since,
    until
FROM session_spans
WHERE agent_id IS NOT NULL
QUALIFY since < until
