-- One row per record and staging column: the value as text, and what is wrong with it.
-- uses: raw_records, staging_columns
WITH cells AS (
    SELECT *, json_extract_string(doc, '$."' || json_key || '"') AS written
    FROM raw_records JOIN staging_columns USING (source)
)
SELECT
    source, file_path, line_no, position, column_name,
    if(data_type = 'VARCHAR', written, nullif(trim(written, ' '), '')) AS cell,
    CASE
        WHEN doc IS NULL THEN 'malformed'
        WHEN data_type <> 'VARCHAR' AND cell IS NOT NULL AND NOT coalesce(CASE data_type
            WHEN 'INTEGER' THEN regexp_full_match(cell, '[+-]?\d+') AND try_cast(cell AS INTEGER) IS NOT NULL
            WHEN 'BIGINT' THEN regexp_full_match(cell, '[+-]?\d+') AND try_cast(cell AS BIGINT) IS NOT NULL
            ELSE abs(try_cast(cell AS DOUBLE)) < 1e18
        END, false) THEN 'bad_number'
        WHEN column_name IN ('sessionid', 'ts', 'song_id') AND cell IS NULL THEN 'missing_required'
        WHEN data_type = 'VARCHAR' AND strlen(cell) > 256 THEN 'too_long'
    END AS reason
FROM cells
