-- uses: delivered_sizes
SELECT
    table_name, row_count AS rows_first, 2 * row_count AS rows_second,
    if(table_name = 'songplays', 2, 1) * distinct_keys AS distinct_keys
FROM delivered_sizes
