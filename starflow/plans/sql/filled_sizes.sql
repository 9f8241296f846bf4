-- The rows of the seven tables once the given staging tables are copied and the star is filled from them.
-- uses: populate_star
SELECT table_name, row_count AS rows_before FROM populate_star
UNION ALL SELECT 'staging_events', count(*) FROM staging_events
UNION ALL SELECT 'staging_songs', count(*) FROM staging_songs
