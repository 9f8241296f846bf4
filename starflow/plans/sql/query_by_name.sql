-- uses: delivered_sizes, rerun_appends
SELECT unnest(['created', 'cleared']) AS moment, table_name, 0::BIGINT AS row_count, 0::BIGINT AS distinct_keys
FROM delivered_sizes
UNION ALL SELECT 'loaded', table_name, row_count, distinct_keys FROM delivered_sizes
UNION ALL SELECT 'appended', table_name, rows_second, distinct_keys FROM rerun_appends
