SELECT DISTINCT * FROM call_updates
UNION ALL BY NAME
SELECT *
FROM main.call_log
WHERE call_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY call_id
    ORDER BY pick_up_timestamp_unix DESC NULLS LAST, ring_timestamp_unix DESC NULLS LAST,
        call_end_timestamp DESC NULLS LAST, call_taker_station_id DESC NULLS LAST,
        latitude DESC NULLS LAST, longitude DESC NULLS LAST
) = 1
