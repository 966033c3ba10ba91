-- uses: centre_calls
WITH talks AS (SELECT * FROM centre_calls WHERE call_duration_seconds > 0),
starts AS (
    SELECT centre_id, pickup_date, sum(call_duration_seconds) AS day_load,
        pickup_date + to_minutes(15 * unnest(range(93))) AS busy_start
    FROM talks
    GROUP BY centre_id, pickup_date
)
SELECT centre_id, pickup_date, busy_start, count(*) AS busy_calls,
    sum(call_duration_seconds) / 3600 AS offered_erlangs,
    sum(call_duration_seconds) / day_load AS share_of_day
FROM starts JOIN talks USING (centre_id, pickup_date)
WHERE pickup_timestamp >= busy_start AND pickup_timestamp < busy_start + INTERVAL 1 HOUR
GROUP BY centre_id, pickup_date, busy_start, day_load
QUALIFY row_number() OVER (
    PARTITION BY centre_id, pickup_date ORDER BY sum(call_duration_seconds) DESC, busy_start
) = 1
