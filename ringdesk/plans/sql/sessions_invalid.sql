-- uses: session_candidates
SELECT * EXCLUDE (next_action),
    CASE
        WHEN next_action = 'logout' THEN 'zero_length'
        WHEN logout_time < login_time THEN 'repeated_login'
        ELSE 'quick_relogin'
    END AS cause
FROM session_candidates
WHERE logout_time <= login_time
