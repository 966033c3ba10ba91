WITH epochs AS (
    SELECT 'ring_timestamp_unix' AS column_name, ring_timestamp_unix AS v FROM call_log
    UNION ALL SELECT 'pick_up_timestamp_unix', pick_up_timestamp_unix FROM call_log
    UNION ALL VALUES ('ring_timestamp_unix', NULL), ('pick_up_timestamp_unix', NULL)
)
SELECT column_name, count(v) AS non_null,
    count(v) FILTER (v IS DISTINCT FROM try_cast(v AS BIGINT)::DOUBLE) AS fractional,
    count(v) FILTER (isfinite(v) AND v <= 1e10) AS second_values,
    count(v) FILTER (isfinite(v) AND v > 1e10) AS millisecond_values,
    fractional = 0 AS is_integral
FROM epochs
GROUP BY column_name
