WITH files AS (
    SELECT 'log_data' AS prefix, file_path, sum(strlen(line_text) + 1) AS size FROM log_lines GROUP BY file_path
    UNION ALL
    SELECT 'song_data', file_path, strlen(file_text) FROM song_files
)
SELECT prefix, file_path, regexp_replace(file_path, '/?[^/]*$', '') AS folder, size::BIGINT AS size_bytes
FROM files
WHERE starts_with(file_path, prefix)
