-- The declared key of every row that one load of the delivery stores.
-- uses: delivered_facts, delivered_events, delivered_songs
SELECT 'staging_events' AS table_name, sessionid::VARCHAR AS key FROM delivered_events
UNION ALL SELECT 'staging_songs', song_id FROM delivered_songs
UNION ALL SELECT 'songplays', (row_number() OVER ())::VARCHAR FROM delivered_facts
UNION ALL
SELECT 'users', userid::VARCHAR FROM delivered_events WHERE page = 'NextSong' AND userid IS NOT NULL
GROUP BY userid, firstname, lastname, gender, level
UNION ALL SELECT 'songs', song_id FROM delivered_songs GROUP BY song_id, title, artist_id, year, duration
UNION ALL
SELECT 'artists', artist_id FROM delivered_songs WHERE artist_id IS NOT NULL
GROUP BY artist_id, artist_name, artist_location, artist_latitude, artist_longitude
UNION ALL SELECT DISTINCT 'time', (ts // 1000)::VARCHAR FROM delivered_events WHERE page = 'NextSong'
