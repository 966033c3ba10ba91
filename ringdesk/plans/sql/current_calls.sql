-- uses: call_records
SELECT * EXCLUDE (update_id, received_at), update_id
FROM call_records
QUALIFY row_number() OVER (
    PARTITION BY call_id ORDER BY received_at DESC NULLS LAST, update_id DESC
) = 1
