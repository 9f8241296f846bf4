-- uses: filled_sizes, delivered_sizes
SELECT table_name, rows_before, 0::BIGINT AS rows_after_reset, row_count AS rows_after, distinct_keys
FROM filled_sizes JOIN delivered_sizes USING (table_name)
