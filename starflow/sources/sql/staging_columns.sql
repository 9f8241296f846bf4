-- The columns of both staging tables, each with the JSON key that fills it.
SELECT
    if(table_name = 'staging_events', 'log', 'song') AS source,
    ordinal_position AS position,
    column_name,
    data_type,
    if(table_name = 'staging_events', json_path[4:-3], column_name) AS json_key
FROM information_schema.columns
JOIN log_jsonpaths ON column_no = ordinal_position
WHERE table_name IN ('staging_events', 'staging_songs')
