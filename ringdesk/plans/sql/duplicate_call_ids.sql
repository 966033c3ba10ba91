SELECT call_id, count(*) AS row_count,
    count(DISTINCT (ring_timestamp_unix, pick_up_timestamp_unix, call_end_timestamp, latitude,
        longitude, call_taker_station_id)) AS versions,
    count(DISTINCT call_taker_station_id) AS station_count,
    CASE
        WHEN versions = 1 THEN 'repeat'
        WHEN count(DISTINCT (ring_timestamp_unix, pick_up_timestamp_unix, call_end_timestamp,
            call_taker_station_id)) = 1 THEN 'relocated'
        ELSE 'conflict'
    END AS kind
FROM call_log
WHERE call_id IS NOT NULL
GROUP BY call_id
HAVING count(*) > 1
