-- uses: traffic_hourly
SELECT period_start AS hour_start, erlangs FROM traffic_hourly WHERE period_start IS NOT NULL
