-- uses: delivered_sizes
SELECT
    table_name, step_no, if(step_no <= 3, 1, 2) AS written_by_run,
    if(step_no <= 3, row_count, 0) AS rows_at_stop, row_count AS rows_final
FROM delivered_sizes
