-- Commas between quotes are hidden behind a control character while a line is split.
SELECT log, line_id, file_name,
    [nullif(replace(field, chr(31), ','), '') FOR field IN string_split(
        list_aggregate(list_transform(string_split(line_text, '"'),
            lambda part, i: if(i % 2 = 0, replace(part, ',', chr(31)), part)), 'string_agg', ''),
        ','
    )] AS f
FROM (
    SELECT 'calls' AS log, * FROM call_lines UNION ALL SELECT 'activity', * FROM activity_lines
)
WHERE line_no <> 1 AND trim(line_text, ' ') <> ''
