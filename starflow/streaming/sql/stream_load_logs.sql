-- uses: raw_records, loadable_records
SELECT
    file_path, count(*) AS lines, count(*) - count(raw_text) AS blank_lines, count(v) AS loaded,
    count(raw_text) - count(v) AS quarantined, min(v['ts']::BIGINT) AS first_ts, max(v['ts']::BIGINT) AS last_ts
FROM (SELECT 'log' AS source, file_path, line_no FROM log_lines)
LEFT JOIN raw_records USING (source, file_path, line_no)
LEFT JOIN loadable_records USING (source, file_path, line_no)
GROUP BY file_path
