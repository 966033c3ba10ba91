SELECT *,
    CASE
        WHEN regexp_full_match(action_timestamp, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
            AND action_timestamp >= '0001'
            THEN try_strptime(action_timestamp, '%Y-%m-%d %H:%M:%S')
    END AS timestamp_parsed
FROM agent_activity
