-- uses: line_fields
WITH numbers AS (
    SELECT *, [
        if(regexp_full_match(v, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN'), v, NULL)::DOUBLE
        FOR v IN [f[2], f[3], f[5], f[6]]
    ] AS n
    FROM line_fields
    WHERE log = 'calls'
)
SELECT line_id, file_name, f[1] AS call_id, n[1] AS ring_timestamp_unix,
    n[2] AS pick_up_timestamp_unix, f[4] AS call_end_timestamp, n[3] AS latitude,
    n[4] AS longitude, f[7] AS call_taker_station_id,
    len(f) <> 7 OR list_count(n) <> list_count([f[2], f[3], f[5], f[6]]) AS malformed
FROM numbers
