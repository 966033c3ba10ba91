SELECT *,
    CASE
        WHEN pick_up_timestamp_unix IS NULL AND call_end_timestamp IS NULL
            AND call_taker_station_id IS NULL THEN 'unanswered'
        WHEN pick_up_timestamp_unix IS NULL THEN 'no_pickup'
        WHEN call_end_timestamp IS NULL THEN 'no_end'
        WHEN call_taker_station_id IS NULL THEN 'no_station'
        ELSE 'unknown_station'
    END AS reason
FROM call_log c
WHERE pick_up_timestamp_unix IS NULL OR call_end_timestamp IS NULL OR NOT EXISTS (
    SELECT 1 FROM agent_activity a WHERE a.call_taker_station_id = c.call_taker_station_id
)
