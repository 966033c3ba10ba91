SELECT *
FROM call_log
WHERE call_taker_station_id IS NULL
    AND pick_up_timestamp_unix IS NOT NULL AND call_end_timestamp IS NOT NULL
