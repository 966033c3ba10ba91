SELECT DISTINCT * FROM main.agent_activity
