-- Every text that is not blank. doc is null unless it is one JSON object without repeated keys.
WITH texts AS (
    SELECT 'log' AS source, file_path, line_no, line_text AS raw_text FROM log_lines
    UNION ALL
    SELECT 'song', file_path, 1, file_text FROM song_files
), parsed AS (
    SELECT *, try_cast(raw_text AS JSON) AS doc FROM texts WHERE NOT regexp_full_match(raw_text, '[ \t\n\v\f\r]*')
)
SELECT * REPLACE (
    CASE WHEN json_type(doc) = 'OBJECT' AND len(json_keys(doc)) = len(list_distinct(json_keys(doc))) THEN doc END AS doc
)
FROM parsed
