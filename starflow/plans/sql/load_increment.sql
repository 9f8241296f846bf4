-- uses: full_refresh, facts_by_origin
WITH all_events AS (
    SELECT * FROM staging_events UNION ALL SELECT * FROM load_log_events
), all_songs AS (
    SELECT * FROM staging_songs UNION ALL SELECT * FROM load_song_files
), rebuilt AS (
    SELECT 'staging_events' AS table_name, count(*) AS size FROM all_events
    UNION ALL SELECT 'staging_songs', count(*) FROM all_songs
    UNION ALL SELECT 'songplays', count(DISTINCT fact) FROM facts_by_origin
    UNION ALL
    SELECT 'users', count(DISTINCT (userid, firstname, lastname, gender, level))
    FROM all_events WHERE page = 'NextSong' AND userid IS NOT NULL
    UNION ALL SELECT 'songs', count(DISTINCT (song_id, title, artist_id, year, duration)) FROM all_songs
    UNION ALL
    SELECT 'artists', count(DISTINCT (artist_id, artist_name, artist_location, artist_latitude, artist_longitude))
    FROM all_songs WHERE artist_id IS NOT NULL
    UNION ALL SELECT 'time', count(DISTINCT ts // 1000) FROM all_events WHERE page = 'NextSong'
)
SELECT table_name, rows_before, size - rows_before AS rows_added FROM full_refresh JOIN rebuilt USING (table_name)
