-- uses: populate_star
SELECT
    table_name,
    row_count + quarantined_rows AS offered_rows,
    quarantined_rows AS violating_rows,
    if(quarantined_rows > 0, 'refused', 'stored') AS status,
    if(quarantined_rows > 0, 0, row_count) AS stored_rows
FROM populate_star
