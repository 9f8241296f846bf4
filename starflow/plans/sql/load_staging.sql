-- uses: raw_records, loadable_records
WITH places AS (
    SELECT 'log' AS source, 'staging_events' AS target, file_path AS batch, file_path, line_no FROM log_lines
    UNION ALL
    SELECT 'song', 'staging_songs', regexp_replace(file_path, '/?[^/]*$', ''), file_path, 1 FROM song_files
), batches AS (
    SELECT target, batch, count(raw_text) AS records, count(raw_text) - count(v) AS bad_records
    FROM places
    LEFT JOIN raw_records USING (source, file_path, line_no)
    LEFT JOIN loadable_records USING (source, file_path, line_no)
    GROUP BY target, batch
)
SELECT *, if(bad_records > 0, 'refused', 'loaded') AS status, if(bad_records > 0, 0, records) AS stored_rows
FROM batches
