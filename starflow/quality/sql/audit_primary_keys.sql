-- uses: build_users, build_songs, build_artists
SELECT table_name, key_value, count(*) AS occurrences
FROM (
    SELECT 'staging_events' AS table_name, sessionid::VARCHAR AS key_value FROM staging_events
    UNION ALL SELECT 'staging_songs', song_id FROM staging_songs
    UNION ALL SELECT 'users', user_id::VARCHAR FROM build_users
    UNION ALL SELECT 'songs', song_id FROM build_songs
    UNION ALL SELECT 'artists', artist_id FROM build_artists
)
GROUP BY table_name, key_value
HAVING count(*) > 1
