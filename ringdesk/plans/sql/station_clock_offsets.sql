-- uses: calls_cleaned
SELECT call_taker_station_id AS station_id, pickup_timestamp::DATE AS pickup_date,
    count(*) AS calls,
    list_sort(list(call_duration_seconds - 18000))[(count(*) + 1) // 2] AS median_gap_seconds,
    floor(median_gap_seconds / 3600 + 0.5)::INT AS offset_hours,
    offset_hours <> -5 AS suspect
FROM calls_cleaned
WHERE call_duration_seconds IS NOT NULL
GROUP BY 1, 2
