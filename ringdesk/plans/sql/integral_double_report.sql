SELECT column_name, count(v) AS non_null,
    count(v) FILTER (v IS DISTINCT FROM try_cast(v AS BIGINT)::DOUBLE) AS fractional,
    fractional = 0 AS is_integral
FROM (SELECT * FROM call_log UNION ALL BY NAME SELECT NULL AS call_id)
UNPIVOT INCLUDE NULLS (
    v FOR column_name IN (ring_timestamp_unix, pick_up_timestamp_unix, latitude, longitude)
)
GROUP BY column_name
