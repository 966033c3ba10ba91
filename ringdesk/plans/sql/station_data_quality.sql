-- uses: timed_calls
SELECT call_taker_station_id AS station_id,
    coalesce(call_taker_station_id IN (SELECT call_taker_station_id FROM agent_activity), false)
        AS in_activity,
    count(*) AS row_count,
    count(*) FILTER (call_id IS NULL) AS no_call_id,
    count(*) FILTER (ring_timestamp IS NULL) AS no_ring,
    count(*) FILTER (pickup_timestamp IS NULL) AS no_pickup,
    count(*) FILTER (call_end_timestamp IS NULL) AS no_end,
    count(call_end_timestamp) FILTER (end_time IS NULL) AS bad_end,
    count(*) FILTER (wait_time_seconds < 0) AS negative_wait,
    count(*) FILTER (call_duration_seconds < 0) AS negative_duration,
    count(*) FILTER (isfinite(ring_timestamp_unix) AND isfinite(pick_up_timestamp_unix)
        AND (ring_timestamp_unix > 1e10) <> (pick_up_timestamp_unix > 1e10)) AS mixed_units,
    count(*) FILTER (NOT located) AS no_location
FROM timed_calls
GROUP BY call_taker_station_id
