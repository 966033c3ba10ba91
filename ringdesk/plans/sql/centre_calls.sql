-- uses: calls_cleaned
SELECT c.*, s.centre_id, pickup_timestamp::DATE AS pickup_date
FROM calls_cleaned c JOIN stations s ON s.station_id = c.call_taker_station_id
WHERE s.centre_id IS NOT NULL
