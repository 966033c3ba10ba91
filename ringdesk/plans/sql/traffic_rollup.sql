-- uses: assigned_calls
SELECT
    CASE grouping(region_name, centre_id, call_taker_station_id)
        WHEN 0 THEN 'station' WHEN 1 THEN 'centre' WHEN 3 THEN 'region' ELSE 'all'
    END AS grain,
    region_name, centre_id, call_taker_station_id AS station_id, count(*) AS row_count,
    count(*) - count(agent_id) AS unassigned, count(DISTINCT agent_id) AS agents,
    avg(call_duration_seconds) AS avg_handle_time, avg(wait_time_seconds) AS avg_wait_time
FROM assigned_calls LEFT JOIN stations s ON s.station_id = call_taker_station_id
GROUP BY ROLLUP (region_name, centre_id, call_taker_station_id)
HAVING count(*) > 0
