-- uses: calls_cleaned, session_spans
WITH gathered AS (
    SELECT agent_id, station_id, login_time, logout_time, count(pickup_timestamp) AS calls,
        sum(greatest(call_duration_seconds, 0))::BIGINT AS handle_seconds,
        min(pickup_timestamp) AS first_pickup, max(pickup_timestamp) AS last_pickup,
        list_sort(list_concat(list(pickup_timestamp), [login_time, logout_time])) AS marks
    FROM session_spans
    LEFT JOIN calls_cleaned ON station_id = call_taker_station_id
        AND login_time <= pickup_timestamp AND pickup_timestamp < until
    GROUP BY agent_id, station_id, login_time, logout_time
)
SELECT * EXCLUDE (marks),
    list_max([date_diff('second', marks[i], marks[i + 1]) FOR i IN range(1, len(marks))])
        AS longest_quiet_seconds
FROM gathered
