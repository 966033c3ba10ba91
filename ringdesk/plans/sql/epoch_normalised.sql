-- uses: timed_calls
SELECT call_id, ring_timestamp, pickup_timestamp FROM timed_calls
