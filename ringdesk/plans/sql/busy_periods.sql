-- uses: traffic_hourly, traffic_daily
SELECT 'hour' AS grain, * FROM traffic_hourly
UNION ALL BY NAME
SELECT 'day' AS grain, * FROM traffic_daily
