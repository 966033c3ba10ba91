-- uses: timed_calls
SELECT * EXCLUDE (end_time, located)
FROM timed_calls
WHERE pick_up_timestamp_unix IS NOT NULL
    AND call_end_timestamp IS NOT NULL
    AND call_taker_station_id IS NOT NULL
