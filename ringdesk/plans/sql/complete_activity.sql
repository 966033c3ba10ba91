SELECT * FROM main.agent_activity
UNION ALL BY NAME
SELECT * EXCLUDE (record_id, received_at) FROM late_activity
