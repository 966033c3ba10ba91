-- uses: session_candidates
SELECT * EXCLUDE (next_action)
FROM session_candidates
WHERE logout_time IS NULL OR logout_time > login_time
