-- uses: call_records
WITH changed AS (
    SELECT *, (ring_timestamp_unix, pick_up_timestamp_unix, call_end_timestamp, latitude,
        longitude, call_taker_station_id) AS content
    FROM call_records
    QUALIFY content IS DISTINCT FROM
        lag(content) OVER (PARTITION BY call_id ORDER BY received_at NULLS FIRST, update_id)
)
SELECT * EXCLUDE (update_id, received_at, content), row_number() OVER versions::INT AS version_no,
    received_at AS valid_from, lead(received_at) OVER versions AS valid_to,
    valid_to IS NULL AS is_current
FROM changed
WINDOW versions AS (PARTITION BY call_id ORDER BY received_at NULLS FIRST, update_id)
