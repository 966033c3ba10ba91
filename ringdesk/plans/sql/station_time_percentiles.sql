-- uses: calls_cleaned
WITH sorted AS (
    SELECT call_taker_station_id AS station_id, measure, count(*) AS n,
        list(seconds ORDER BY seconds) AS v
    FROM calls_cleaned
    UNPIVOT (seconds FOR measure IN (wait_time_seconds AS wait, call_duration_seconds AS handle))
    WHERE seconds >= 0
    GROUP BY ALL
)
SELECT station_id, measure, n AS value_count, v[(n * 50 + 99) // 100] AS p50,
    v[(n * 90 + 99) // 100] AS p90, v[(n * 99 + 99) // 100] AS p99, v[n] AS longest
FROM sorted
