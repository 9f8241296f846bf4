-- The seven tables in write order, and their sizes after one load of the delivery.
-- uses: delivered_keys
SELECT table_name, step_no::INTEGER AS step_no, count(key) AS row_count, count(DISTINCT key) AS distinct_keys
FROM unnest(['staging_events', 'staging_songs', 'songplays', 'users', 'songs', 'artists', 'time'])
    WITH ORDINALITY AS steps(table_name, step_no)
LEFT JOIN delivered_keys USING (table_name)
GROUP BY table_name, step_no
