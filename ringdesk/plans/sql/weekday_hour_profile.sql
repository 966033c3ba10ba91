-- uses: traffic_hourly
SELECT isodow(pickup_date)::INT AS iso_weekday, pickup_hour, count(*) AS hours_seen,
    avg(call_count) AS mean_calls, avg(erlangs) AS mean_erlangs, max(erlangs) AS max_erlangs,
    rank() OVER (ORDER BY round(avg(erlangs), 12) DESC NULLS LAST)::INT AS load_rank
FROM traffic_hourly
WHERE pickup_date IS NOT NULL
GROUP BY 1, 2
