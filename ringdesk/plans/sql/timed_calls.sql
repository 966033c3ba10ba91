WITH seconds AS (
    SELECT *,
        trunc(if(ring_timestamp_unix > 1e10, ring_timestamp_unix / 1000, ring_timestamp_unix))
            - 18000 AS ring,
        trunc(if(pick_up_timestamp_unix > 1e10,
            pick_up_timestamp_unix / 1000, pick_up_timestamp_unix)) - 18000 AS pickup
    FROM call_log
),
times AS (
    SELECT * EXCLUDE (ring, pickup),
        make_timestamp(1000000 * if(ring BETWEEN -62135596800 AND 253402300799, ring, NULL)::BIGINT)
            AS ring_timestamp,
        make_timestamp(
            1000000 * if(pickup BETWEEN -62135596800 AND 253402300799, pickup, NULL)::BIGINT
        ) AS pickup_timestamp,
        CASE
            WHEN regexp_full_match(call_end_timestamp, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
                AND call_end_timestamp >= '0001'
                THEN try_strptime(call_end_timestamp, '%Y-%m-%d %H:%M:%S')
        END AS end_time
    FROM seconds
)
SELECT *,
    date_diff('second', pickup_timestamp, end_time) AS call_duration_seconds,
    date_diff('second', ring_timestamp, pickup_timestamp) AS wait_time_seconds,
    coalesce(abs(latitude) <= 90 AND abs(longitude) <= 180
        AND (latitude <> 0 OR longitude <> 0), false) AS located
FROM times
