-- uses: filled_sizes
-- open: bytes_before, bytes_after
SELECT
    table_name, if(table_name LIKE 'staging%', 'dropped', 'kept') AS status, rows_before,
    if(status = 'kept', rows_before, 0) AS rows_on_disk
FROM filled_sizes
UNION ALL SELECT 'no_such_table', 'absent', 0, 0
