-- uses: calls_cleaned, sessions_at_pickup
SELECT call_id, pickup_timestamp, coalesce(sessions, 0) AS total_number_of_agents
FROM calls_cleaned LEFT JOIN sessions_at_pickup USING (pickup_timestamp)
