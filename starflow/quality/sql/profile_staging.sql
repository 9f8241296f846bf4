WITH cells AS (
    SELECT 'staging_events' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM staging_events) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'staging_songs', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM staging_songs) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
SELECT
    table_name, column_name, count(cells.table_name) AS row_count, row_count - count(cell) AS nulls,
    count(DISTINCT cell) AS distinct_values,
    if(data_type = 'VARCHAR', count(*) FILTER (cell = ''), NULL) AS empty_strings,
    if(data_type = 'VARCHAR', max(strlen(cell))::INTEGER, NULL) AS max_bytes,
    if(data_type = 'VARCHAR', NULL, min(try_cast(cell AS BIGINT))) AS min_value,
    if(data_type = 'VARCHAR', NULL, max(try_cast(cell AS BIGINT))) AS max_value
FROM information_schema.columns LEFT JOIN cells USING (table_name, column_name)
WHERE table_name IN ('staging_events', 'staging_songs')
GROUP BY table_name, column_name, data_type
