-- uses: calls_cleaned, session_spans
WITH calls AS (
    SELECT row_number() OVER () AS n, call_id, call_taker_station_id, pickup_timestamp, centre_id
    FROM calls_cleaned LEFT JOIN stations ON station_id = call_taker_station_id
),
placed AS (SELECT * FROM session_spans LEFT JOIN stations USING (station_id)),
counts AS (
    SELECT n, count(DISTINCT agent_id) AS anywhere,
        count(DISTINCT agent_id) FILTER (s.centre_id = c.centre_id) AS in_centre
    FROM calls c
    LEFT JOIN placed s ON login_time <= pickup_timestamp AND pickup_timestamp < until
    GROUP BY n
)
SELECT call_id, call_taker_station_id, pickup_timestamp, centre_id, anywhere AS agents_anywhere,
    if(centre_id IS NULL, NULL, in_centre) AS agents_in_centre
FROM calls JOIN counts USING (n)
