-- uses: calls_cleaned, sessions_built, assigned_calls
SELECT 'calls_loaded' AS stage, count(*) AS row_count FROM call_log
UNION ALL SELECT 'calls_cleaned', count(*) FROM calls_cleaned
UNION ALL SELECT 'activity_loaded', count(*) FROM agent_activity
UNION ALL SELECT 'sessions_built', count(*) FROM sessions_built
UNION ALL SELECT 'calls_validated', count(*) FROM calls_cleaned
    WHERE call_taker_station_id IN (SELECT call_taker_station_id FROM agent_activity)
UNION ALL SELECT 'calls_enriched', count(*) FROM assigned_calls
