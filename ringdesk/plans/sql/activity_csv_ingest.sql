-- uses: line_fields
SELECT line_id, file_name, f[1] AS call_taker_id, f[2] AS action_timestamp, f[3] AS action_type,
    f[4] AS call_taker_station_id,
    CASE
        WHEN regexp_full_match(f[2], '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d') AND f[2] >= '0001'
            THEN try_strptime(f[2], '%Y-%m-%d %H:%M:%S')
    END AS timestamp_parsed,
    CASE
        WHEN len(f) <> 4 THEN 'field_count'
        WHEN timestamp_parsed IS NULL THEN 'bad_time'
        ELSE 'ok'
    END AS status
FROM line_fields
WHERE log = 'activity'
