-- uses: raw_cells
SELECT source, file_path, line_no, reason, if(reason = 'malformed', NULL, column_name) AS column_name, raw_text
FROM raw_cells JOIN raw_records USING (source, file_path, line_no)
WHERE reason IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY source, file_path, line_no
    ORDER BY list_position(['malformed', 'bad_number', 'missing_required', 'too_long'], reason), position
) = 1
