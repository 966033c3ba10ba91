-- uses: line_fields
WITH fields AS (
    SELECT file_name, unnest(f[1:7]) AS v,
        unnest(['call_id', 'ring_timestamp_unix', 'pick_up_timestamp_unix', 'call_end_timestamp',
            'latitude', 'longitude', 'call_taker_station_id']) AS column_name
    FROM line_fields
    WHERE log = 'calls'
),
typed AS (
    SELECT file_name, column_name, count(v) AS filled,
        CASE
            WHEN filled = 0 THEN 'empty'
            WHEN bool_and(regexp_full_match(v, '[+-]?\d{1,18}')) THEN 'integer'
            WHEN bool_and(regexp_full_match(v, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN'))
                THEN 'double'
            WHEN bool_and(regexp_full_match(v, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d') AND v >= '0001')
                AND count(try_strptime(v, '%Y-%m-%d %H:%M:%S')) = filled THEN 'timestamp'
            ELSE 'string'
        END AS file_type
    FROM fields
    GROUP BY file_name, column_name
),
usual AS (
    SELECT column_name, file_type AS commonest
    FROM typed
    WHERE file_type <> 'empty'
    GROUP BY column_name, file_type
    QUALIFY row_number() OVER (
        PARTITION BY column_name
        ORDER BY count(*) DESC, list_position(['integer', 'double', 'timestamp'], file_type)
    ) = 1
)
SELECT typed.*, coalesce(commonest, 'empty') AS usual_type,
    file_type NOT IN ('empty', usual_type) AS drifts
FROM typed LEFT JOIN usual USING (column_name)
