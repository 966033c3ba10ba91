-- The log before and after the late rows, kept apart by a side that is packed with the agent.
SELECT * EXCLUDE (side) REPLACE ({'side': side, 'id': call_taker_id} AS call_taker_id)
FROM (
    SELECT *, unnest(['old', 'new']) AS side FROM main.agent_activity
    UNION ALL BY NAME
    SELECT * EXCLUDE (record_id, received_at), 'new' AS side FROM late_activity
)
