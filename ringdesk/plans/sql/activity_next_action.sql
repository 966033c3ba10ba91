-- uses: ordered_actions
SELECT * EXCLUDE (previous_action) FROM ordered_actions
